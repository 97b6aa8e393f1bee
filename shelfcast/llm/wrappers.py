"""Extract the articles of web pages by inducing a wrapper for each host from all its pages.

1. Each page is parsed once into a layout and blocks of text.
2. Every distinct layout of a host is aligned with the host's most common one by simple tree matching, which gives
   each block a slot that means the same on all the host's pages.
3. Texts are counted per slot. Those that are constant across pages are template; slots whose text varies are
   content, as far as they lie in the main region and are not menus, adverts or comments.
4. The pages are filtered by these rules.

Python sees a page or a layout at a time. All that concerns a whole host is aggregation, so hosts may be any size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.dom import (
    TEXT_NODE,
    flag_boilerplate_leaves,
    match_trees,
    parse_html,
    slot_paths,
)
from shelfcast.llm.grouping import with_group_aggregates
from shelfcast.llm.regions import SlotStats, build_content_rules
from shelfcast.llm.staging import ScratchDir, stage
from shelfcast.llm.words import split_batches, to_utf8_bytes
from shelfcast.operators.lookups import lookup_join
from shelfcast.sources.tasks import map_rows

_HOST_PATTERN = r"\A\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PARSED_SCHEMA = "layout string, article long, blocks array<struct<leaf: int, text: string, link_chars: int>>"
_BATCH_BYTES = 2 << 20
_LAYOUT_KEY = ["host", "layout_id"]


def extract_articles(
    pages: DataFrame, constant_share: float = 0.8, least_pages: int = 3
) -> DataFrame:
    """Per row of `pages` (`page_id`, `url`, `html`): `page_id`, `url` and the `text` of its article.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by line
    breaks. A text is template if it fills its slot on `constant_share` of the pages with that slot, and on
    `least_pages` at least. A host with fewer pages is judged by its markup and the amount of text alone.

    Null or empty html gives an empty text, and very long or malformed html is read to its end. Pages without a
    host count as one host. Repeated rows each get their result, but copies of an article count once, so they never
    make it template. A null `page_id` stays null, and an empty table gives no rows.
    """
    parsed = stage(_parse_pages(pages), "parsed-pages")
    with ScratchDir(pages.sparkSession, "wrappers") as scratch:
        layouts = scratch.stage(_align_layouts(parsed))
        slots = scratch.stage(
            _slot_statistics(parsed, layouts, constant_share, least_pages, scratch)
        )
        ruled = lookup_join(
            parsed,
            _build_extraction_rules(layouts, slots),
            _LAYOUT_KEY,
            "left",
            spread_by=["page_id", "url"],
        )

    def is_content(block: Column) -> Column:
        return ~array_contains(
            col("rules")[col("rule_of")[block.leaf]], xxhash64(block.text)
        )

    return ruled.select(
        "page_id",
        "url",
        array_join(F.filter("blocks", is_content).text, "\n").alias("text"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    fields = pa.struct(to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA)))

    def describe(page: bytes) -> tuple:
        layout, blocks = parse_html(page.decode(errors="replace"))
        marked = list(flag_boilerplate_leaves(layout))
        unmarked = [
            block.text
            for block in blocks
            if not marked[block.leaf] and not block.link_chars
        ]
        article = xxhash.xxh3_64_intdigest(
            "\n".join(unmarked or [block.text for block in blocks]).encode()
        )
        return json.dumps(layout, separators=(",", ":")), article >> 1, blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            described = pa.array(
                [describe(page) for page in to_utf8_bytes(batch["text"])], fields
            ).flatten()
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *described],
                ["page_id", "url", *fields.names],
            )

    sources = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string").alias("text")
    )
    parsed = sources.mapInArrow(
        run, f"{sources.drop('text').schema.toNullable().toDDL()}, {_PARSED_SCHEMA}"
    )
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    return parsed.withColumns({"host": host, "layout_id": xxhash64("layout")})


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Each distinct layout of each host, with the slot of each of its leaves."""

    def align(layouts: Iterator[tuple]) -> Iterator[tuple]:
        for host, layout_id, text, common in layouts:
            layout = json.loads(text)
            paths = slot_paths(layout, match_trees(layout, json.loads(common))[1], host)
            yield host, layout_id, text, [
                xxhash.xxh3_64_intdigest(path.encode()) >> 1 for path in paths
            ]

    layouts = parsed.groupBy(*_LAYOUT_KEY, "layout").agg(count("*").alias("pages"))
    commonest = F.max(
        struct(
            col("layout").contains(TEXT_NODE[0]), "pages", -length("layout"), "layout"
        )
    )
    paired = with_group_aggregates(layouts, ["host"], "layout_id", common=commonest)
    schema = "host string, layout_id long, layout string, slots array<long>"
    return map_rows(
        paired.select(*_LAYOUT_KEY, "layout", col("common.layout").alias("common")),
        align,
        schema,
        500,
    )


def _slot_statistics(
    parsed: DataFrame,
    layouts: DataFrame,
    constant_share: float,
    least_pages: int,
    scratch: ScratchDir,
) -> DataFrame:
    """The fields of `Slot` for each `slot`. Only hashes and lengths of the texts are shuffled."""

    def outline(block: Column) -> Column:
        measures = {
            "text": xxhash64(block.text),
            "chars": length(block.text),
            "link_chars": block.link_chars,
        }
        return struct(
            block.leaf.alias("leaf"),
            *(value.alias(name) for name, value in measures.items()),
        )

    outlines = parsed.select(
        *_LAYOUT_KEY, "page_id", "article", transform("blocks", outline).alias("blocks")
    )
    placed = lookup_join(
        outlines,
        layouts.drop("layout"),
        _LAYOUT_KEY,
        "inner",
        spread_by=["page_id", "article"],
    )
    blocks = placed.select("article", "slots", inline("blocks"))
    blocks = scratch.stage(
        blocks.withColumn("slot", col("slots")[col("leaf")]).drop("slots", "leaf")
    )

    pages = scratch.stage(
        blocks.groupBy("slot").agg(count_distinct("article").alias("pages"))
    )
    sizes = [F.max(name).alias(name) for name in ("chars", "link_chars")]
    texts = scratch.stage(
        blocks.groupBy("slot", "text").agg(
            count_distinct("article").alias("uses"), *sizes
        )
    )
    texts = lookup_join(texts, pages, ["slot"], "inner", spread_by=["text"])
    uses = col("uses")
    chars = col("chars")
    link_chars = col("link_chars")
    shared = (uses > 1) & (uses >= constant_share * col("pages"))
    # Shared text keeps a trace of weight, so that there is a main region even where nothing varies.
    prose = uses * (chars - link_chars) * when(shared, 1).otherwise(1000)
    return texts.groupBy("slot", "pages").agg(
        (F.sum(prose) / 1000 / col("pages")).alias("prose"),
        (F.sum(uses * link_chars) / F.sum(uses * chars)).alias("link_share"),
        collect_list(when(shared & (uses >= least_pages), col("text"))).alias(
            "constants"
        ),
    )


def _build_extraction_rules(layouts: DataFrame, slots: DataFrame) -> DataFrame:
    """The wrapper: each layout's `content_rules`, and in `rule_of` the number of each leaf's rule, if it has one.

    Thousands of leaves may share a slot with as many constant texts, so a layout lists each slot's texts only once.
    """

    def decide(described: Iterator[tuple]) -> Iterator[tuple]:
        for host, layout_id, layout, leaf_slots, listed in described:
            figures = {entry["slot"]: SlotStats(**entry["figures"]) for entry in listed}
            leaf_rules = build_content_rules(
                json.loads(layout), [figures[slot] for slot in leaf_slots]
            )
            rules = {
                slot: rule
                for slot, rule in zip(leaf_slots, leaf_rules)
                if rule is not None
            }
            numbers = {slot: number for number, slot in enumerate(rules)}
            rule_of = [
                None if rule is None else numbers[slot]
                for slot, rule in zip(leaf_slots, leaf_rules)
            ]
            yield host, layout_id, list(rules.values()), rule_of

    used = layouts.select(*_LAYOUT_KEY, explode(array_distinct("slots")).alias("slot"))
    used = lookup_join(used, slots, ["slot"], "inner", spread_by=["layout_id"])
    listed = collect_list(struct("slot", struct(*SlotStats._fields).alias("figures")))
    described = layouts.join(
        used.groupBy(_LAYOUT_KEY).agg(listed.alias("listed")), _LAYOUT_KEY
    )
    schema = "host string, layout_id long, rules array<array<long>>, rule_of array<int>"
    return map_rows(described, decide, schema, 500)
