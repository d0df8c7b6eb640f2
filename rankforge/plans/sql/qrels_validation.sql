select query_id, doc_id, count(*) as n_rows, count(distinct relevance) as n_grades,
       min(relevance) as min_relevance, max(relevance) as max_relevance
from judgments group by query_id, doc_id having count(*) >= 2
