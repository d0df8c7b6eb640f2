select record_id, trec_id, warc_date, content_length
from crawl_records where trec_id in (select doc_id from id_list)
