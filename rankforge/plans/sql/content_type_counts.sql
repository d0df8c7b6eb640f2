select case when regexp_matches(http_header, '(?im)^content-type[ \t]*:') then
            split_part(lower(trim(regexp_extract(http_header, '(?im)^content-type[ \t]*:([^\r\n]*)', 1), E' \t\r\n\x0b\x0c')), ';', 1)
       end as mime,
       count(*) as n_records,
       coalesce(sum(octet_length(payload)), 0)::bigint as total_payload_bytes
from crawl_records group by 1
