SELECT code, role, role_type FROM role_codes
