select split_part(line, ' ', 1) as doc_id, cast(split_part(line, ' ', 2) as float) as pagerank
from pagerank_lines
where split_part(line, ' ', 1) in (select doc_id from id_list)
