with trimmed as (
  select source, line_no, regexp_replace(line, '\s+$', '') as s from letor_lines
), cut as (
  select source, line_no, s, strpos(s, ' #') as c from trimmed
), parts as (
  select source, line_no, string_split(substr(s, 1, c - 1), ' ') as items, substr(s, c + 2) as comment from cut
), entries as (
  select source, line_no,
         cast(string_split(items[2], ':')[2] as bigint) as query_id,
         string_split(string_split(replace(comment, ' = ', '='), ' ')[1], '=')[2] as doc_id,
         cast(items[1] as integer) as relevance,
         list_transform(items[3:], lambda x: cast(string_split(x, ':')[2] as double)) as features
  from parts
), cells as (
  select source, line_no, query_id, doc_id, relevance,
         unnest(features) as v, generate_subscripts(features, 1) as j
  from entries
), norms as (
  select query_id, j, sqrt(sum(v * v)) as norm from cells group by query_id, j
)
select c.source, c.line_no, c.query_id, c.doc_id, c.relevance,
       list(case when n.norm = 0 then 0.0 else c.v / n.norm end order by c.j) as features
from cells c join norms n on c.query_id = n.query_id and c.j = n.j
group by c.source, c.line_no, c.query_id, c.doc_id, c.relevance
