select distinct doc_id from id_list
