select record_id, target_uri as url,
       case when http_header is not null then octet_length(payload)::bigint end as payload_length,
       case when regexp_matches(http_header, '(?im)^content-type[ \t]*:') then
            split_part(lower(trim(regexp_extract(http_header, '(?im)^content-type[ \t]*:([^\r\n]*)', 1), E' \t\r\n\x0b\x0c')), ';', 1)
       end as mime
from crawl_records
