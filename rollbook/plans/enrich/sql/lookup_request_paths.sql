SELECT first_name, last_name, request_path FROM lookup_distinct_names
