SELECT * EXCLUDE (_c0, "index") FROM raw_directors
