with trimmed as (
  select source, line_no, line, regexp_replace(line, '\s+$', '') as s from letor_received
), parts as (
  select *, string_split(s, ' #') as p, string_split(string_split(s, ' #')[1], ' ') as items from trimmed
), tested as (
  select source, line_no, line, p, items, case
    when len(p) <> 2 then 'comment'
    when not regexp_full_match(items[1], '-?[0-9]+') or try_cast(items[1] as integer) is null then 'relevance'
    when not regexp_full_match(coalesce(items[2], ''), 'qid:-?[0-9]+')
      or try_cast(substr(items[2], 5) as bigint) is null then 'query'
    when len(list_filter(items[3:], lambda x: not regexp_full_match(x, '[^:]*:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      or not coalesce(isfinite(try_cast(substr(x, strpos(x, ':') + 1) as double)), false))) > 0 then 'feature'
    when not contains(string_split(replace(p[2], ' = ', '='), ' ')[1], '=') then 'document'
    end as reason
  from parts
), received as (
  select source, line_no, p[1] as scores, p[2] as comment from tested where reason is null
), existing as (
  select source, line_no, substr(s, 1, strpos(s, ' #') - 1) as scores, substr(s, strpos(s, ' #') + 2) as comment
  from (select source, line_no, regexp_replace(line, '\s+$', '') as s from letor_lines)
), entries as (
  select side, source, line_no, cast(substr(items[2], 5) as bigint) as query_id, cast(items[1] as integer) as relevance,
         substr(key, strpos(key, '=') + 1) as doc_id,
         list_transform(items[3:], lambda x: cast(substr(x, strpos(x, ':') + 1) as double)) as features
  from (select side, source, line_no, string_split(scores, ' ') as items,
               string_split(replace(comment, ' = ', '='), ' ')[1] as key
        from (select 0 as side, * from existing union all select 1 as side, * from received))
), last as (
  select side, query_id, relevance, doc_id, arg_max(features, (source, line_no)) as features
  from entries group by side, query_id, relevance, doc_id
), cells as (
  select unnest(range(least(len(a.features), len(b.features)))) as feature, a.features as x, b.features as y
  from last a join last b using (query_id, relevance, doc_id) where a.side = 0 and b.side = 1
), pairs as (
  select feature, x[feature + 1] as x, y[feature + 1] as y from cells
)
select cast(feature as integer) as feature, count(*) as n_common, count(*) filter (x <> y) as n_changed,
       avg(y - x) as mean_change, max(abs(y - x)) as max_change,
       case when min(x) < max(x) and min(y) < max(y) then corr(x, y) end as correlation
from pairs group by feature
