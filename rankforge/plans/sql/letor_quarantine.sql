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
)
select source, line_no, line, reason from tested where reason is not null
