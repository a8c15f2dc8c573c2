"""Sources: input and stored tables, raw feed payloads, request planning and fetching."""
