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
), idx as (
  select query_id, relevance, doc_id, arg_max(features, (source, line_no)) as features
  from entries group by query_id, relevance, doc_id
)
select query_id, count(*) as n_entries,
  count(*) filter (where 'shots/' || doc_id || '.png' in (select path from asset_files)) as n_image,
  count(*) filter (where 'shots_query/' || query_id || '-' || doc_id || '.png' in (select path from asset_files)) as n_query_image,
  count(*) filter (where 'shots/' || doc_id || '.png' in (select path from asset_manifest)) as n_cached_image,
  count(*) filter (where 'saliency/' || doc_id || '.png' in (select path from asset_manifest union select path from asset_files)) as n_saliency
from idx group by query_id
