with fetches as (
  select distinct trec_id as doc_id, record_id, target_uri as url, warc_date, content_length
  from crawl_records where warc_type = 'response' and trec_id is not null
)
select doc_id,
       arg_max(record_id, (warc_date, record_id)) as record_id,
       arg_max(url, (warc_date, record_id)) as url,
       max(warc_date) as warc_date,
       arg_max(content_length, (warc_date, record_id)) as content_length,
       count(distinct record_id) as n_fetches
from fetches group by doc_id
