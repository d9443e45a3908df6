FROM registered_rows
WHERE lower(rtrim(login_name, ' ')) = 'svc_portal' AND lower(rtrim(program_name, ' ')) = 'portal api'
