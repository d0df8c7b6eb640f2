select record_id, warc_file, record_offset, warc_type, trec_id
from crawl_records where trec_id is not null
