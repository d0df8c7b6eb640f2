with docs as (
  select distinct trec_id as doc_id from crawl_records
  where trec_id is not null
    and (content_length <= 1000000 or trec_id in (select doc_id from id_list))
), pr as (
  select split_part(line, ' ', 1) as doc_id, cast(split_part(line, ' ', 2) as float) as pagerank
  from pagerank_lines
)
select d.doc_id, pr.pagerank, cast(pr.pagerank as double) * 1000000 as scaled
from docs d join pr on d.doc_id = pr.doc_id
