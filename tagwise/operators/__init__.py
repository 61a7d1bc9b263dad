"""Table operators: taggers, gender, envelopes, scoring, orders, logs, similarity."""
