select record_id, warc_file, record_offset, warc_type, trec_id, content_length,
       case when trec_id is null then 'no_trec_id' else 'oversize' end as reason
from crawl_records
where trec_id is null
   or (content_length > 1000000 and trec_id not in (select doc_id from id_list))
