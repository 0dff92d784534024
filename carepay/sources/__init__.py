"""Readers for raw feeds, landed files and stored documents."""

from carepay.sources.feeds import (
    from_broker,
    read_feed,
    read_feed_stream,
    read_kafka,
    read_kafka_stream,
    table_path,
    write_kafka,
)
from carepay.sources.files import read_csv_with_header, read_landed_lines, read_numbered_lines, read_text_lines
from carepay.sources.documents import read_documents, read_variants, variant_fields, variant_schema

__all__ = [
    "from_broker",
    "read_csv_with_header",
    "read_documents",
    "read_feed",
    "read_feed_stream",
    "read_kafka",
    "read_kafka_stream",
    "read_landed_lines",
    "read_numbered_lines",
    "read_text_lines",
    "read_variants",
    "table_path",
    "variant_fields",
    "variant_schema",
    "write_kafka",
]
