"""Fixed schemas of the paper corpus and its side tables."""

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("ids", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
])

PAPER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("paperAbstract", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("venue", T.StringType()),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("outCitations", T.ArrayType(T.StringType())),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

# A merged record carries every paper field except the abstract.
RECORD_FIELDS = ["id", "title", "venue", "year", "authors", "outCitations", "topics"]

REVISION = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("paper_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("outCitations", T.ArrayType(T.StringType())),
    T.StructField("topics", T.ArrayType(T.StringType())),
])

CORPUS_LINE = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FIELD_LABEL = T.StructType([
    T.StructField("paper_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])
