select warc_file,
       count(*) as n_records,
       count(*) filter (where warc_type = 'response') as n_responses,
       count(trec_id) as n_with_trec_id,
       sum(content_length)::bigint as total_content_length,
       min(warc_date) as first_date,
       max(warc_date) as last_date
from crawl_records group by warc_file
