"""Writers: files, key-value hashes, JDBC tables, Kafka topics, fan-out."""
