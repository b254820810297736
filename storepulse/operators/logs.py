"""App log ingest: stamping, routing and parsing into startup and event records.

The collector stamps every message with its receive time (``ts`` in epoch
milliseconds, replacing any client value) and routes it by ``type``: exactly
``startup`` goes to the startup stream, everything else to the event stream.
Parsing binds the known keys as text and quarantines messages without a
device id. All steps are narrow column expressions over one JSON parse; the
only shuffle is the de-duplication of redelivered messages by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions import columns as C

STARTUP = "startup"
EVENT = "event"


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: rows equal in ``seq`` are one message.

    Copies are equal in every column, and so are the rows parsed from them,
    so a whole-row ``distinct`` removes them. It is planned as a hash
    aggregate with map-side partial aggregation and no aggregation buffers,
    after the parse has narrowed the rows to the needed fields (a
    ``dropDuplicates(["seq"])`` would need a sort-based ``first`` per column).
    """
    return df.distinct()


def with_stamp(logs: DataFrame) -> DataFrame:
    """Add ``ts`` (epoch ms of ``received_at``), ``log_date`` and ``log_hour`` in UTC."""
    ts = C.epoch_ms("received_at")
    return logs.withColumn("ts", ts).withColumn("log_date", C.utc_date("ts")).withColumn("log_hour", C.utc_hour("ts"))


# Bodies are strict JSON: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_object(body: Column, kind: str) -> Column:
    """``body`` read as ``kind`` (a struct or map type with the text key ``end``); null unless it is one JSON object and nothing else.

    White space around the object is fine. The parser stops after a complete
    value, so text behind the object is found by an element put after it:
    it must be read as the second and last one.
    """
    mark = F.xxhash64(body).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')), f"array<{kind}>", STRICT_JSON)
    end = F.get(parsed, F.lit(1)).getItem("end").cast("string")
    return F.when((F.size(parsed) == 2) & (end == mark), F.get(parsed, F.lit(0)))


def parse_bodies(logs: DataFrame) -> DataFrame:
    """Bind the known body keys as text and flag bodies that are JSON objects.

    Keys are matched exactly; JSON numbers become their decimal text and a
    client ``ts`` is ignored. Adds ``is_object``, the stamp columns and one
    column per key in ``schemas.LOG_BODY_KEYS``.
    """
    keys = ", ".join(f"{k}: string" for k in [*schemas.LOG_BODY_KEYS, "end"])
    df = with_stamp(logs).withColumn("_b", whole_object(F.col("body"), f"struct<{keys}>"))
    cols = [F.col("_b").getField(k).alias(k) for k in schemas.LOG_BODY_KEYS]
    return df.select("seq", "received_at", "ts", "log_date", "log_hour", F.col("_b").isNotNull().alias("is_object"), *cols)


def has_device(mid_col: str = "mid"):
    return F.col(mid_col).isNotNull() & (F.col(mid_col) != F.lit(""))


def is_startup():
    """Type exactly 'startup': case-sensitive, no trimming."""
    return F.coalesce(F.col("type") == F.lit(STARTUP), F.lit(False))


_STARTUP_COLS = ["seq", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts", "log_date", "log_hour"]
_EVENT_COLS = ["seq", "mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"]


def startups(logs: DataFrame) -> DataFrame:
    """Startup records without removing redelivered copies.

    For aggregates that are insensitive to exact copies (first startup,
    distinct devices) this skips the ``seq`` shuffle. Only bodies that hold the
    word or an escape, which could spell it, are parsed.
    """
    body = F.col("body")
    p = parse_bodies(logs.withColumn("body", F.when(body.contains(STARTUP) | body.contains("\\"), body)))
    return p.where(F.col("is_object") & is_startup() & has_device()).select(*_STARTUP_COLS)


def events(logs: DataFrame) -> DataFrame:
    """Event records without removing redelivered copies."""
    p = parse_bodies(logs)
    return p.where(F.col("is_object") & ~is_startup() & has_device()).select(*_EVENT_COLS)


def startup_records(logs: DataFrame) -> DataFrame:
    """Typed startup records, one per message (``seq``)."""
    return one_per_seq(startups(logs))


def event_records(logs: DataFrame) -> DataFrame:
    """Typed event records, one per message (``seq``)."""
    return one_per_seq(events(logs))


def log_rejects(logs: DataFrame) -> DataFrame:
    """Quarantined messages, one per ``seq``, with a reason.

    ``not_json_object`` for bodies that are not JSON objects and
    ``no_device`` for objects without a non-empty ``mid``; ``dt`` is the UTC
    date of receipt and ``topic`` the stream the message was routed to.
    """
    p = parse_bodies(logs)
    reason = F.when(~F.col("is_object"), F.lit("not_json_object")).when(~has_device(), F.lit("no_device"))
    topic = F.when(F.col("is_object") & is_startup(), F.lit(STARTUP)).when(F.col("is_object"), F.lit(EVENT))
    out = p.select("seq", reason.alias("reason"), topic.alias("topic"), F.col("log_date").alias("dt"))
    return one_per_seq(out.where(F.col("reason").isNotNull()))


def split_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Startup records, event records and rejects from parsed messages (one per ``seq``).

    ``parsed`` is ``one_per_seq(parse_bodies(logs))``; splitting one parse
    avoids reading and parsing the bodies once per output.
    """
    obj = F.col("is_object")
    startups = parsed.where(obj & is_startup() & has_device()).select(*_STARTUP_COLS)
    events = parsed.where(obj & ~is_startup() & has_device()).select(*_EVENT_COLS)
    reason = F.when(~obj, F.lit("not_json_object")).when(~has_device(), F.lit("no_device"))
    topic = F.when(obj & is_startup(), F.lit(STARTUP)).when(obj, F.lit(EVENT))
    rejects = parsed.select("seq", reason.alias("reason"), topic.alias("topic"), F.col("log_date").alias("dt"))
    return startups, events, rejects.where(F.col("reason").isNotNull())


def _with_plain(df: DataFrame) -> DataFrame:
    """Add ``_plain``: whether ``body`` is one flat, compact object with each key once and no ``ts``, so that a stamp can be put behind its last value."""
    body = F.col("body")
    compact = body.startswith("{") & ~body.contains("\\") & ~body.contains('": ') & ~F.substring(body, 2, 2**31 - 1).contains("{")
    # With its only closing brace at the end, nothing can stand behind the object.
    compact = compact & (F.instr(body, "}") == F.length(body))
    # Reading keys alone would let single quotes and control characters pass.
    compact = compact & ~body.rlike(r"['\x00-\x1F]")
    # Each step is a column of its own, or Spark would read the body again wherever it is used.
    df = df.withColumn("_flat", F.when(compact, body)).withColumn("_keys", F.json_object_keys("_flat"))
    once = (F.size("_keys") > 0) & (F.size(F.array_distinct("_keys")) == F.size("_keys")) & ~F.array_contains("_keys", "ts")
    return df.withColumn("_plain", F.coalesce(once, F.lit(False))).drop("_flat", "_keys")


def stamp_and_route(logs: DataFrame) -> DataFrame:
    """Stamp each JSON-object message with ``ts`` and route it to a topic.

    ``value`` is the original object with ``ts`` set to the receive time in
    epoch ms; every other key keeps its value and JSON type, and of a repeated
    key the last value stays. Adds ``is_object`` so callers can split off the
    quarantined messages, whose ``value`` is the body as it came. Most
    bodies are plain and get their stamp as text; only the others are taken apart.
    """
    plain = F.col("_plain")
    df = _with_plain(with_stamp(logs))
    df = df.withColumn("_object", whole_object(F.when(~plain, F.col("body")), "map<string, variant>"))
    obj = F.col("_object")
    keys = F.map_keys(obj)
    is_last = lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), entry["key"])
    entries = F.filter(F.map_entries(obj), lambda entry: entry["key"] != F.lit("ts"))
    # Repeated keys are rare, and only they need a look at all keys behind each.
    last_entries = F.filter(F.map_entries(obj), lambda entry, i: (entry["key"] != F.lit("ts")) & is_last(entry, i))
    others = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_entries)
    stamped = F.map_concat(
        F.map_from_entries(others),
        F.create_map(F.lit("ts"), F.parse_json(F.col("ts").cast("string"))),
    )
    type_text = F.try_variant_get(obj.getItem("type"), "$", "string")
    starts = F.when(plain, F.contains("body", F.lit(f'"type":"{STARTUP}"'))).otherwise(F.coalesce(type_text == F.lit(STARTUP), F.lit(False)))
    appended = F.concat(F.rtrim("body", F.lit("}")), F.lit(',"ts":'), F.col("ts").cast("string"), F.lit("}"))
    return df.select(
        "seq",
        F.when(starts, F.lit(STARTUP)).otherwise(F.lit(EVENT)).alias("topic"),
        F.when(plain, appended).otherwise(F.coalesce(F.to_json(stamped), "body")).alias("value"),
        "received_at",
        "log_date",
        (plain | obj.isNotNull()).alias("is_object"),
    )


def log_ingest(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stamped and routed messages, one per ``seq``, and the quarantined rest.

    Returns ``(routed, rejects)``: ``routed`` has ``seq, topic, value,
    received_at, log_date``; ``rejects`` has ``seq, reason, dt`` for bodies
    that are not JSON objects.
    """
    s = stamp_and_route(logs)
    routed = one_per_seq(s.where("is_object").drop("is_object"))
    rejects = one_per_seq(
        s.where(~F.col("is_object")).select("seq", F.lit("not_json_object").alias("reason"), F.col("log_date").alias("dt"))
    )
    return routed, rejects


QUARANTINE = "quarantine"


def stamped_messages(logs: DataFrame) -> DataFrame:
    """All messages, one per ``seq``, routed to ``startup``, ``event`` or ``quarantine``.

    Bodies that are not JSON objects go to the quarantine (dead-letter) topic
    as they came, so one pass and one write publish both the routed messages
    and the rejects. Copies are brought together by ``seq`` before they are
    removed, so that no task holds all messages of its part of the input.
    """
    s = stamp_and_route(one_per_seq(logs.select("seq", "received_at", "body").repartition("seq")))
    topic = F.when(F.col("is_object"), F.col("topic")).otherwise(F.lit(QUARANTINE))
    return s.select("seq", topic.alias("topic"), "value", "received_at", "log_date")


def read_messages(published: DataFrame) -> DataFrame:
    """Published messages bound with the keys of the startup and event topics, in the shape of ``parse_bodies``."""
    value = F.from_json("value", schemas.LOG_TOPIC)
    df = with_stamp(published).withColumn("is_object", F.col("topic") != QUARANTINE)
    df = df.withColumn("_b", F.when(F.col("is_object"), value))
    return df.select("seq", "received_at", "ts", "log_date", "log_hour", "is_object", *[F.col("_b").getField(k).alias(k) for k in schemas.LOG_BODY_KEYS])


def marked_messages(parsed: DataFrame, kind: str) -> DataFrame:
    """The records of one topic and its messages without a device or an object, told apart by ``usable``."""
    columns = _STARTUP_COLS if kind == STARTUP else _EVENT_COLS
    return parsed.withColumn("usable", F.col("is_object") & has_device()).select(*columns, "is_object", "usable")


def marked_records(marked: DataFrame) -> DataFrame:
    """The usable ones of ``marked_messages``."""
    return marked.where("usable").drop("is_object", "usable")


def marked_rejects(marked: DataFrame, kind: str) -> DataFrame:
    """The others of ``marked_messages``, with the reason and the topic they came from."""
    reason = F.when(F.col("is_object"), F.lit("no_device")).otherwise(F.lit("not_json_object"))
    topic = F.when(F.col("is_object"), F.lit(kind))
    return marked.where("NOT usable").select("seq", reason.alias("reason"), topic.alias("topic"), F.col("log_date").alias("dt"))
