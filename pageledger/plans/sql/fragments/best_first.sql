updatedon DESC NULLS LAST, _ingested_at DESC NULLS LAST, _raw_uri DESC
