"""Personal data in text: four patterns, and contexts learnt from what they match.

Patterns find email addresses, network addresses, card and phone numbers. Those
are seeds: the two words before each are a lexical pattern. Every other token
with a digit, or with a sign between letters, is an instance that such a context
may introduce, too. Scores pass
between contexts and instances for a few rounds: a context is worth the mean of
its instances, an instance the mean of its contexts, and seeds stay certain.
Instances behind contexts that end with a high score are reported as personal
data of the context's kind, though no pattern knows their form. All work is in
Spark expressions, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]

#: The patterns. Repeats give nothing back and start where a run does, so a long text takes time in proportion.
PATTERNS = {
    "email": "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
#: A text without this has no match.
MARKS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
INSTANCE = "(?<!\\S)(?=[^\\s0-9]*+[0-9]|\\S*\\p{L}[^\\s\\p{L}0-9'’-]++\\p{L})\\S*[\\p{L}0-9]"

ROUNDS = 3
#: A context reports its instances from this score on ...
MIN_SCORE = 0.5
#: ... if this many different seeds follow it.
MIN_SEEDS = 3
#: Code points before a match that are searched for its two words of context.
CONTEXT_CHARS = 80
#: Elements of an array that are worked on together.
BLOCK = 64


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    weights = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), weight)
    return F.aggregate(weights, F.lit(0), lambda a, b: a + b) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(f"^(?:{BYTE}\\.){{3}}{BYTE}$"),
    "card": lambda value: _let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), _passes_luhn(d)).otherwise(False)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _tail(text: Column) -> Column:
    return F.substring(text, F.greatest(F.length(text) - CONTEXT_CHARS, F.lit(0)) + 1, F.lit(CONTEXT_CHARS))


def _context(before: Column) -> Column:
    """The last two words of a text in lower case, or an empty string."""
    words = F.array_remove(F.split(F.lower(_tail(before)), "\\s+"), "")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " ")).otherwise("")


def _blocks(values: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` elements."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))


def _running(values: Column, begin: Column) -> Column:
    """``begin``, then its sum with the first value, with the first two and so on."""
    return F.aggregate(values, F.array(begin), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def _places(lengths: Column) -> Column:
    """Where each piece of a text begins, from the lengths of all pieces.

    Sums grow inside short blocks only, so that many pieces take time in proportion.
    """
    totals = F.transform(_blocks(lengths), lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b))
    return F.flatten(F.zip_with(_blocks(lengths), F.slice(_running(totals, F.lit(0)), F.lit(1), F.size(totals)),
                                lambda block, begin: F.slice(_running(block, begin), F.lit(1), F.size(block))))


def find_matches(text: Column, pattern: str, kind: str | None = None) -> Column:
    """Non-overlapping matches, leftmost first: ``(kind, start, end, value, context)`` in code points."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,context:string>>")

    def place(pairs: Column, begins: Column) -> Column:
        def match(pair: Column, i: Column) -> Column:
            start = F.get(begins, i) + F.length(pair["before"])
            # The words before a match may belong to the two matches before it.
            earlier = [_tail(F.coalesce(F.get(pairs, i - back)[part], F.lit(""))) for back in (2, 1) for part in ("before", "value")]
            return F.struct(F.lit(kind).cast("string").alias("kind"), start.alias("start"), (start + F.length(pair["value"])).alias("end"),
                            pair["value"].alias("value"), _context(F.concat(*earlier, _tail(pair["before"]))).alias("context"))

        return F.transform(pairs, match)

    def pair_up(found: Column) -> Column:
        return F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found,
                          lambda before, value: F.struct(before.alias("before"), value.alias("value")))

    def all_places(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["value"]))
        return _let(lengths, lambda known: _let(_places(known), lambda begins: place(pairs, begins)))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) > 0, _let(pair_up(found), all_places)).otherwise(empty))


def _clear_of(others: Column, seeds: Column) -> Column:
    """The matches that overlap no seed; each block of them is held against the seeds near it only."""
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def clear(block: Column) -> Column:
        reach = F.struct(block[0]["start"].alias("start"), F.element_at(block, -1)["end"].alias("end"))
        return _let(F.filter(seeds, lambda s: meet(s, reach)), lambda near: F.filter(block, lambda o: ~F.exists(near, lambda s: meet(s, o))))

    return F.when(F.size(others) > 0, F.flatten(F.transform(_blocks(others), clear))).otherwise(others)


def _seeds(text: Column, kind: str) -> Column:
    """The valid matches of a kind; a text without the kind's mark is not searched."""
    marked = F.when(F.contains(text, F.lit(MARKS[kind])), text).otherwise("")
    return F.filter(find_matches(marked, PATTERNS[kind], kind), lambda m: VALID[kind](m["value"]))


def _score_contexts(rows: DataFrame) -> DataFrame:
    """``(context, kind)`` of the contexts that reliably introduce personal data."""
    seen = rows.select(F.explode(F.concat("seeds", "others")).alias("m")).select("m.context", "m.value", "m.kind").where("context <> ''")
    certain = [F.max((F.col("kind") == kind).cast("double")) for kind in KINDS]
    links = stored(seen.groupBy("context", "value").agg(*[F.coalesce(c, F.lit(0.0)).alias(k) for c, k in zip(certain, KINDS)]))
    seeds = links.groupBy("value").agg(*[F.max(k).alias(f"seed_{k}") for k in KINDS])
    values = seeds.select("value", *[F.col(f"seed_{k}").alias(f"score_{k}") for k in KINDS])
    for turn in range(ROUNDS):
        # One missing instance is added to each context, so that one seed alone proves little.
        contexts = links.join(values, "value").groupBy("context").agg(
            *[(F.sum(f"score_{k}") / (F.count("*") + 1)).alias(f"worth_{k}") for k in KINDS],
            *[F.sum(k).alias(f"seeds_{k}") for k in KINDS])
        contexts = stored(contexts.where(" + ".join(f"worth_{k}" for k in KINDS) + " > 0"))
        if turn < ROUNDS - 1:
            passed = links.join(contexts, "context").groupBy("value").agg(*[F.avg(f"worth_{k}").alias(f"worth_{k}") for k in KINDS])
            values = seeds.join(passed, "value").select("value", *[F.greatest(f"seed_{k}", f"worth_{k}").alias(f"score_{k}") for k in KINDS])
    strong = [F.when((F.col(f"worth_{k}") >= MIN_SCORE) & (F.col(f"seeds_{k}") >= MIN_SEEDS), F.lit(k)) for k in KINDS]
    return contexts.select("context", F.coalesce(*strong).alias("kind")).where("kind is not null")


def private_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, seeds, learnt)`` of every document: what patterns find, and what contexts add.

    Both are arrays with ``kind``, ``start`` and ``end`` in code points, end
    exclusive, by kind as in ``KINDS`` and then start. A learnt span overlaps no
    seed. Null and empty texts have none. Rows that repeat a key keep spans of their own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.concat(*[_seeds(content, kind) for kind in KINDS]).alias("seeds"),
                             find_matches(content, INSTANCE).alias("others"))
    rows = stored(found.withColumn("others", _clear_of(F.col("others"), F.col("seeds"))))
    added = (rows.select("row", F.explode("others").alias("m")).select("row", "m.start", "m.end", "m.context")
             .join(_score_contexts(rows), "context"))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    learnt = added.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("learnt"))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.join(learnt, "row", "left").select(
        F.col("key").alias(key), plain(F.col("seeds")).alias("seeds"), F.coalesce(plain(F.col("learnt")), none).alias("learnt"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def in_order(spans: Column) -> Column:
    """Spans by kind as in ``KINDS``, then start."""
    return F.flatten(F.array(*[F.sort_array(of_kind(spans, kind)) for kind in KINDS]))
