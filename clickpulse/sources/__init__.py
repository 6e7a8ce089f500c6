"""Readers: the stored tables, the click topic (Kafka or stored message files), landed text files and
seeded synthetic clicks."""
