select source, line_no, cast(split_part(split_part(line, ' ', 2), ':', 2) as bigint) as query_id, line
from letor_lines
