select r.record_id, r.trec_id, r.content_length,
       r.trec_id in (select doc_id from id_list) as listed
from crawl_records r
where r.trec_id is not null
  and (r.content_length <= 1000000 or r.trec_id in (select doc_id from id_list))
