"""Schemas shared by readers, writers and jobs."""

from pyspark.sql import types as T

# The five-column question table.  Names, order and types are fixed so that
# tables written by other tools in this layout load unchanged.
QUESTION_SCHEMA = T.StructType(
    [
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("query_name", T.StringType(), True),
        T.StructField("query_type", T.IntegerType(), True),
        T.StructField("timestamp", T.DoubleType(), True),
        T.StructField("classification", T.StringType(), True),
    ]
)
QUESTION_COLUMNS = [f.name for f in QUESTION_SCHEMA.fields]

# One row per packet record read from a capture file.
PACKET_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("record_offset", T.LongType(), True),
        T.StructField("timestamp", T.DoubleType(), True),
        T.StructField("link_type", T.IntegerType(), True),
        T.StructField("orig_len", T.IntegerType(), True),
        T.StructField("frame", T.BinaryType(), True),
    ]
)

# The decoded event feed of the sensors.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("sensor_id", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("src_port", T.IntegerType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("dst_port", T.IntegerType(), True),
        T.StructField("transport", T.StringType(), True),
        T.StructField("msg_id", T.IntegerType(), True),
        T.StructField("is_response", T.BooleanType(), True),
        T.StructField("rcode", T.IntegerType(), True),
        T.StructField("qname", T.BinaryType(), True),
        T.StructField("qtype", T.IntegerType(), True),
        T.StructField("qclass", T.IntegerType(), True),
    ]
)
