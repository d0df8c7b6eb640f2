with entries as (
  select cast(string_split(string_split(line, ' ')[2], ':')[2] as bigint) as query_id,
         string_split(string_split(replace(substr(line, strpos(line, ' #') + 2), ' = ', '='), ' ')[1], '=')[2] as doc_id
  from (select regexp_replace(line, '\s+$', '') as line from letor_lines)
), current as (
  select trec_id as doc_id, arg_max({'url': target_uri}, (warc_date, record_id)).url as url
  from crawl_records where warc_type = 'response' and trec_id is not null group by trec_id
)
select doc_id, any_value(url) as url, count(distinct query_id) as n_queries
from entries left join current using (doc_id)
where 'shots/' || doc_id || '.png' not in (select path from asset_files)
group by doc_id
