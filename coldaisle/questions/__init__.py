"""A read-only query API for assistants and tools. Requests reference entities and fields by name and cannot send SQL."""
