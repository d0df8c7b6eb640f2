with listed as (
  select distinct trec_id as doc_id from crawl_records
  where trec_id in (select doc_id from id_list) and payload is not null
), pr as (
  select split_part(line, ' ', 1) as doc_id, cast(split_part(line, ' ', 2) as float) as pagerank
  from pagerank_lines
  where split_part(line, ' ', 1) in (select doc_id from id_list)
)
select l.doc_id, pr.pagerank, cast(pr.pagerank as double) * 1000000 as scaled
from listed l join pr on l.doc_id = pr.doc_id
