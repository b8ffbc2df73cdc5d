"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

A line's normalized form ("form") is its lowercased alphanumeric tokens joined by spaces. Two forms match if they share
a bucket (one of their `edit_blocking_keys`) and have high edit similarity. Only the first occurrence in each connected
component of matching forms is kept.

Candidate generation runs on hashes, after exact deduplication. Buckets are split by length into tiles, and pairs are
prefiltered locally within each tile using a bound with no false negatives. Text is shuffled only to tiles where its
form still has a candidate pair, and each tile emits at most one edge per form. Tiles are processed in sequential waves
to keep the replicated data on disk at any time proportional to the corpus size.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwright.llm.components import Components
from bandwright.llm.documents import deduplicate_by_document_key
from bandwright.llm.edit_keys import allowed_edits, edit_blocking_keys
from bandwright.llm.edit_sieve import bit_planes, prefilter_pairs
from bandwright.llm.expressions import character_codes, once, within_edits
from bandwright.llm.storing import short_lived_shuffles, stored
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.folders import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"

# A bucket is treated as skewed if at least this many of its forms appear in the size-estimation sample.
_CROWD_WITNESSES = 8

# For buckets of up to this many forms, the pivot pass saves less than it costs to fetch the texts.
_FEW_FORMS = 16

# Near-duplicates typically share at least this many buckets. Sharing fewer usually indicates only a common passage.
_MANY_BUCKETS = 4

# Width of a length bucket (`grade`) on a log scale.
_GRADE_STEP = 1 / 32

# A pivot covers two adjacent ranges of this many length buckets, so forms of nearly equal length always share a pivot.
_PIVOT_GRADES = 3

# A form uses one extra unit of tile capacity (`n_seats`) per this many characters, which bounds a tile's size in bytes.
_SEAT_CHARS = 8192

# Target number of forms per bucket-assignment task, and of characters per tile-comparison task.
_TASK_FORMS, _TASK_CHARS = 50_000, 4 << 20

# Prefiltering uses fewer characters per task because its aggregation is faster with a small hash table.
_SIFTING_TASK_CHARS = 1 << 20

# Target wave size as a fraction of the corpus's characters, and its lower bound in characters.
_WAVE_SHARE, _MIN_WAVE_CHARS = 0.5, 128 << 20


def deduplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_similarity: float = 0.8,
    tile_size: int = 256,
) -> DataFrame:
    """Remove duplicate lines, adding `n_lines` (the original count) and `removed_lines` (zero-based line numbers).

    Forms match if ``1 - edits / longer length >= min_similarity``; see `edit_blocking_keys` for possible false
    negatives. The first occurrence by id, then line number, is kept, so duplicates within a document are also removed.
    Skewed buckets are compared in tiles of about `tile_size` forms, which does not affect the result.

    Lines are split on line feeds. Lines without a letter or digit are always kept. Null text stays null and has zero
    lines; a document that loses every line is kept with empty text. Rows with the same id and text are deduplicated.
    """
    text = F.col("row").getField(text_col)
    unique_docs_df = deduplicate_by_document_key(docs, id_col, text_col)
    lines_df = unique_docs_df.select("key", F.split(text, "\n").alias("lines"))
    with short_lived_shuffles(docs.sparkSession):
        flagged_df = _with_line_numbers(
            unique_docs_df, *_find_duplicate_lines(lines_df, min_similarity, tile_size)
        )
    return _remove_lines(flagged_df.withColumnRenamed("numbers", "removed"), text_col)


def _find_duplicate_lines(
    lines: DataFrame, min_similarity: float, tile_size: int
) -> tuple[DataFrame, int]:
    """Return the position (`place`) of each duplicate of an earlier line, and the total number of lines with words."""
    dedup_key = F.struct("outline", F.xxhash64("text").alias("digest")).alias(
        "identity"
    )
    hashed_df = _normalize_lines(lines, F.lit(True)).select(dedup_key, "place")
    occurrences = MaterializedTable(
        hashed_df, n_chars=F.zeroifnull(F.sum(_signature_length("identity.outline")))
    )
    counts_df = occurrences.rows.groupBy("identity").agg(
        F.expr("min(place) first"), F.expr("count(*) - 1 n_copies")
    )
    duplicate_keys = MaterializedTable(
        counts_df.filter("n_copies > 0"), n_copies=F.zeroifnull(F.sum("n_copies"))
    )
    flagged_df = duplicate_keys.look_up(occurrences.rows, "identity")
    exact_duplicates_df = flagged_df.filter("place != first").select("place")
    originals_df = flagged_df.filter("first IS NULL OR place = first").select(
        "identity.outline", "place"
    )
    n_lines = occurrences.n_rows
    n_duplicates = duplicate_keys.measures["n_copies"]

    is_first = F.expr("numbers IS NULL OR NOT array_contains(numbers, line)")
    distinct_df = _normalize_lines(
        _with_line_numbers(lines, exact_duplicates_df, n_duplicates), is_first
    )
    candidate_buckets = _find_candidate_forms(
        distinct_df, n_lines - n_duplicates, min_similarity, tile_size
    )
    candidates = _assign_form_ids(originals_df, candidate_buckets)
    wave_chars = max(
        int(occurrences.measures["n_chars"] * _WAVE_SHARE), _MIN_WAVE_CHARS
    )
    components = _ComponentFinder(
        candidates, lines, min_similarity, tile_size, wave_chars
    ).groups()

    labeled_df = components.label(
        candidates.rows.select("form", "place"), "form", "group"
    )
    first_occurrences = stored(
        labeled_df.groupBy("group").agg(F.min("place").alias("first")),
        candidates.n_rows,
    )
    near_duplicates_df = (
        first_occurrences.look_up(labeled_df, "group")
        .filter("place != first")
        .select("place")
    )
    return exact_duplicates_df.union(near_duplicates_df), n_lines


def _normalize_lines(
    lines: DataFrame, condition: Column, *extra_cols: Column
) -> DataFrame:
    """Normalize the lines that satisfy `condition` and contain a word.

    Returns each line's position (`place`), normalized `text` and signature (`outline`: length, then checksum).
    """
    exploded_df = lines.select("*", F.posexplode_outer("lines").alias("line", "text"))
    normalized_text = F.array_join(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0), " "
    )
    filtered_df = exploded_df.filter(condition & F.col("text").rlike(_WORD))
    forms_df = filtered_df.select(
        F.struct("key", "line").alias("place"),
        normalized_text.alias("text"),
        *extra_cols,
    )
    return forms_df.withColumn(
        "outline", F.expr("shiftleft(bigint(length(text)), 32) | crc32(text)")
    )


def _signature_length(signature: Column | str) -> Column:
    return F.shiftright(signature, 32)


def _lengths_compatible(a: Column, b: Column, min_similarity: float) -> Column:
    return F.abs(a - b) <= allowed_edits(F.greatest(a, b), min_similarity)


def _length_bucket(length: Column) -> Column:
    return F.floor(F.log(length) / _GRADE_STEP)


def _with_line_numbers(
    documents: DataFrame, positions: DataFrame, max_positions: int
) -> DataFrame:
    """Add a `numbers` column listing each document's line numbers found in `positions`, or null if there are none."""
    by_document_df = positions.groupBy("place.key").agg(
        F.collect_list("place.line").alias("numbers")
    )
    return documents.join(
        stored(by_document_df, max_positions).join_side(), "key", "left"
    )


def _find_candidate_forms(
    forms: DataFrame, n_forms: int, min_similarity: float, tile_size: int
) -> MaterializedTable:
    """Return `bucket` and `outline` for a superset of the forms that share a bucket with one of compatible length.

    Members of skewed buckets are all kept without being grouped together, so sampling error cannot drop candidates.
    """
    # A separate column lets Spark compile the keys, and explode_outer avoids an inferred filter that recomputes them.
    keyed_df = forms.withColumn(
        "keys", edit_blocking_keys(F.col("text"), min_similarity)
    )
    exploded_df = keyed_df.select(
        "place", "outline", F.explode_outer("keys").alias("bucket")
    )
    sample_df = exploded_df.filter(
        F.xxhash64("place") % max(1, tile_size // _CROWD_WITNESSES) == 0
    )
    skewed_buckets = stored(
        sample_df.groupBy("bucket").count().filter(f"count >= {_CROWD_WITNESSES}"),
        n_forms,
    )
    flagged_df = skewed_buckets.look_up(exploded_df.drop("place"), "bucket")
    salted_df = flagged_df.selectExpr(
        "bucket", "outline", "if(count IS NULL, NULL, outline) AS seat"
    )

    length_window = Window.partitionBy("bucket", "seat").orderBy("outline")
    prev_compatible, next_compatible = (
        _lengths_compatible(
            _signature_length("outline"),
            _signature_length(offset_fn("outline").over(length_window)),
            min_similarity,
        )
        for offset_fn in (F.lag, F.lead)
    )
    candidates_df = salted_df.withColumn(
        "is_kept", F.isnotnull("seat") | prev_compatible | next_compatible
    ).filter("is_kept")
    return stored(candidates_df.select("bucket", "outline"), n_forms)


def _assign_form_ids(
    originals: DataFrame, candidates: MaterializedTable
) -> MaterializedTable:
    """Assign a unique `form` ID to each candidate and return it with its `place`, `length` and sorted `buckets`."""
    buckets_df = candidates.rows.groupBy("outline").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )
    forms_df = originals.join(buckets_df, "outline").select(
        "place", _signature_length("outline").cast("int").alias("length"), "buckets"
    )
    return MaterializedTable(
        forms_df.withColumn("form", F.monotonically_increasing_id())
    )


class _ComponentFinder:
    """Finds connected components of matching `forms` without enumerating the pairs within a component.

    The first pass compares each form with a few pivots that share many of its buckets, which connects most of a
    near-duplicate cluster in linear time. The second pass only needs to compare forms in different components.

    Both passes produce tile entries (`seats`). An entry holds a `form` ID with its `place`, `length` and component
    (`group`), and is eventually assigned a `tile` and the candidates (`partners`) to compare against in that tile.
    """

    def __init__(
        self,
        forms: MaterializedTable,
        lines: DataFrame,
        min_similarity: float,
        tile_size: int,
        wave_chars: int,
    ) -> None:
        self._min_similarity = min_similarity
        self._tile_size = tile_size
        self._wave_chars = wave_chars
        self._forms, self._lines = forms, lines
        self._n_cores = lines.sparkSession.sparkContext.defaultParallelism

    def groups(self) -> Components:
        n_forms = self._forms.n_rows
        large_buckets = self._larger_buckets()
        pivot_components = Components(
            self._links(self._seats_with_pivots(large_buckets)), n_forms
        )
        forms_df = pivot_components.label(self._forms.rows, "form", "group")
        cross_edges = stored(
            self._links(
                self._sifted(self._seats_across(forms_df, large_buckets), forms_df)
            ),
            n_forms,
        )
        return (
            Components(pivot_components.links.union(cross_edges.rows), n_forms)
            if cross_edges.n_rows
            else pivot_components
        )

    def _larger_buckets(self) -> MaterializedTable:
        """Return the buckets above the small-bucket threshold, with their `size` in units of tile capacity."""
        sizes_df = (
            _members(self._forms.rows)
            .groupBy("bucket")
            .agg(F.sum("n_seats").alias("size"))
        )
        return stored(
            sizes_df.filter(F.col("size") > min(_FEW_FORMS, self._tile_size)),
            self._forms.n_rows,
        )

    def _seats_with_pivots(self, large_buckets: MaterializedTable) -> MaterializedTable:
        """Build tile entries pairing each form with the pivots that cover its length in many of its large buckets."""
        eligible_df = _members(
            self._forms.rows.filter(F.size("buckets") >= _MANY_BUCKETS)
        )
        members_df = large_buckets.look_up(eligible_df, "bucket").filter("size > 0")
        length_range = F.floor(_length_bucket(F.col("length")) / _PIVOT_GRADES)
        entry = F.struct("form", "length", "place").alias("own")
        exploded_df = members_df.select(
            entry,
            F.explode(
                F.array(*(F.xxhash64("bucket", length_range + n) for n in (0, 1)))
            ).alias("span"),
        )
        spans_df = exploded_df.groupBy("span").agg(
            F.max("own.form").alias("pivot"), F.count("*").alias("size")
        )
        pivots = stored(
            spans_df.filter(F.col("size") > min(_FEW_FORMS, self._tile_size)),
            self._forms.n_rows,
        )
        grouped_pairs = (
            pivots.look_up(exploded_df, "span")
            .filter("own.form != pivot")
            .groupBy("own", "pivot")
        )
        pair_counts_df = grouped_pairs.agg(
            F.count("*").alias("n_spans"), F.max("size").alias("size")
        )
        # A bucket can be counted twice, once per span.
        candidates_df = pair_counts_df.filter(F.col("n_spans") >= 2 * _MANY_BUCKETS)
        n_tiles_expr = (
            f"ceil(size * (1 + own.length DIV {_SEAT_CHARS}) / {self._tile_size})"
        )
        tile_expr = f"xxhash64(pivot, pmod(xxhash64(own.form), {n_tiles_expr})) AS tile"
        form_entries_df = stored(
            candidates_df.selectExpr(tile_expr, "own.*", "array(pivot) AS partners"),
            self._forms.n_rows,
        ).rows
        pivot_entries_df = (
            form_entries_df.selectExpr("tile", "partners[0] AS form")
            .distinct()
            .join(self._forms.rows, "form")
        )
        entries_df = form_entries_df.unionByName(
            pivot_entries_df.drop("buckets"), allowMissingColumns=True
        )
        return _measure_tile_entries(entries_df.withColumn("group", F.col("form")))

    def _seats_across(
        self, forms: DataFrame, large_buckets: MaterializedTable
    ) -> MaterializedTable:
        """Build entries for cross-component comparisons within each `bucket`, one row per form and bucket.

        A tile is a pair of blocks from one bucket. Instead of a tile and partners, each entry has its `block`, the
        block ranges to compare against (`opposite`) and its form's `earlier` buckets. A bucket that fits in one tile
        is a single block.
        """
        members_df = large_buckets.look_up(_members(forms), "bucket")
        needs_split = F.ifnull(F.col("size") > self._tile_size, F.lit(False))
        columns = "form", "place", "length", "group", "earlier"
        unsplit_df = members_df.filter(~needs_split).selectExpr(
            "bucket AS tile", "0 AS side", *columns
        )
        tiles_df = _group_by_tile(
            unsplit_df.repartition(
                self._n_cores + self._forms.n_rows // _TASK_FORMS, "tile"
            )
        )
        paired_entries = F.filter(
            "seats", lambda a: F.exists("seats", lambda b: self._meet(a, b))
        )
        single_block_df = tiles_df.select("tile", F.inline(paired_entries)).selectExpr(
            "tile AS bucket",
            "0L AS block",
            "array(struct(0L AS low, 0L AS high)) AS opposite",
            *columns,
        )
        entries_df = single_block_df.union(
            self._in_blocks(members_df.filter(needs_split)).select(
                *single_block_df.columns
            )
        )
        n_tiles = F.expr(
            "aggregate(opposite, 0L, (total, blocks) -> total + blocks.high - blocks.low + 1)"
        )
        return _measure_tile_entries(entries_df, n_tiles)

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Split buckets into blocks ordered by length. `opposite` lists the length-compatible blocks for each `block`.

        The largest exclusion set (see `_with_circles`) gets separate, negatively numbered blocks, which are not
        compared with each other.
        """
        binned_df = self._with_circles(members).withColumn(
            "grade", _length_bucket(F.col("length"))
        )
        keyed_df = binned_df.withColumn(
            "shelf", F.struct("bucket", "is_inner", "grade")
        )
        sizes_df = (
            keyed_df.groupBy("shelf")
            .agg(F.sum("n_seats").alias("size"))
            .select("*", "shelf.*")
        )
        offsets_df = sizes_df.selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY bucket, is_inner ORDER BY grade) - size start",
        )

        def get_block_id(offset: str) -> Column:
            return F.expr(
                f"((start + {offset}) DIV {self._tile_size}) ^ if(is_inner, -1, 0)"
            )

        # In a similar pair, the shorter form is at least `min_similarity` times the length of the longer.
        radius = ceil(1e-6 - log(max(self._min_similarity, 2**-31)) / _GRADE_STEP)
        length_window = (
            Window.partitionBy("bucket").orderBy("grade").rangeBetween(-radius, radius)
        )
        block_bounds = (get_block_id("0"), get_block_id("size - 1"))
        is_inner = F.col("is_inner")
        outer_range, inner_range = (
            F.struct(
                F.min(F.when(condition, F.least(*block_bounds)))
                .over(length_window)
                .alias("low"),
                F.max(F.when(condition, F.greatest(*block_bounds)))
                .over(length_window)
                .alias("high"),
            )
            for condition in (~is_inner, is_inner)
        )
        ranges_expr = "filter(array(outers, if(is_inner, NULL, inners)), blocks -> blocks.low IS NOT NULL) AS opposite"
        layout_df = offsets_df.withColumns(
            {"outers": outer_range, "inners": inner_range}
        ).selectExpr("shelf", "start", "size", ranges_expr)
        joined_df = (
            stored(layout_df, self._forms.n_rows)
            .look_up(keyed_df, "shelf")
            .filter("size(opposite) > 0")
        )
        return joined_df.withColumn("block", get_block_id("pmod(xxhash64(form), size)"))

    def _with_circles(self, members: DataFrame) -> DataFrame:
        """Add an `is_inner` flag marking the members of each bucket's largest exclusion set.

        Forms in an exclusion set need not be compared in this bucket: they are in the same component, or have the same
        earlier bucket as their largest (`home`). A common passage therefore fills the tiles of only one bucket,
        regardless of how many blocking keys it has.
        """
        primary_bucket = F.expr(
            "min_by(bucket, struct(-size, bucket)) OVER (PARTITION BY form)"
        )
        assigned = MaterializedTable(
            members.withColumn("home", primary_bucket).drop("size")
        )
        sets_df = assigned.rows.selectExpr(
            "bucket", "n_seats", "stack(2, group, NULL, NULL, home) AS (group, home)"
        )
        eligible_df = sets_df.filter("home IS NULL OR home < bucket")
        sizes_df = eligible_df.groupBy("bucket", "group", "home").agg(
            F.sum("n_seats").alias("size")
        )
        largest_df = sizes_df.groupBy("bucket").agg(
            F.max(F.struct("size", "group", "home")).alias("largest")
        )
        joined_df = stored(largest_df, assigned.n_rows // self._tile_size).look_up(
            assigned.rows, "bucket"
        )
        return joined_df.withColumn(
            "is_inner", F.expr("group <=> largest.group OR home <=> largest.home")
        )

    def _meet(self, a: Column, b: Column) -> Column:
        """Check whether two tile entries should be compared. A pair is compared only in its first shared bucket.

        Entries on `side` 1 are paired with those on side -1, and entries on side 0 with each other.
        """
        is_compatible = _lengths_compatible(
            a["length"], b["length"], self._min_similarity
        )
        is_cross_pair = (a["side"] == -b["side"]) & (a["group"] != b["group"])
        return (
            is_cross_pair
            & is_compatible
            & ~F.arrays_overlap(a["earlier"], b["earlier"])
        )

    def _sifted(self, seats: MaterializedTable, forms: DataFrame) -> MaterializedTable:
        """Prefilter entries to those with a possible match. In each pair, the longer lists the shorter as a partner."""
        planes = bit_planes(F.col("text")).alias("planes")
        candidates_df = self._in_waves(
            self._sift_tiles, seats, planes, _SIFTING_TASK_CHARS, _replicate_to_tiles
        )
        return _measure_tile_entries(candidates_df.join(forms.drop("buckets"), "form"))

    def _sift_tiles(self, seats: DataFrame) -> DataFrame:
        all_pairs_df = (
            _group_by_tile(seats)
            .withColumn("a", F.explode("seats"))
            .withColumn("b", F.explode("seats"))
        )
        is_longer = F.expr(
            "a.length > b.length OR a.length = b.length AND a.form > b.form"
        )
        pairs_df = all_pairs_df.filter(
            is_longer & self._meet(F.col("a"), F.col("b"))
        ).selectExpr(
            "tile",
            *("a.form AS longer", "a.planes AS left", "a.length AS left_length"),
            *("b.form AS shorter", "b.planes AS right", "b.length AS right_length"),
        )
        max_edits = allowed_edits(F.col("left_length"), self._min_similarity)
        candidates_df = prefilter_pairs(
            pairs_df.withColumn("allowed", max_edits), "tile", "longer", "shorter"
        )
        endpoints_df = candidates_df.selectExpr(
            "tile", "stack(2, longer, shorter, shorter, NULL) AS (form, partner)"
        )
        return endpoints_df.groupBy("tile", "form").agg(
            F.collect_list("partner").alias("partners")
        )

    def _links(self, seats: MaterializedTable) -> DataFrame:
        """Return edges (`a`, `b`) between components that connect every entry to its matching partners."""
        return self._in_waves(self._link_tiles, seats, F.col("text"), _TASK_CHARS)

    def _link_tiles(self, seats: DataFrame) -> DataFrame:
        """Build a spanning forest per tile, processing entries in order and skipping already connected partners."""

        def is_match(a: Column, b: Column) -> Column:
            max_edits = allowed_edits(
                F.greatest(a["length"], b["length"]), self._min_similarity
            )
            return once(
                max_edits,
                lambda edits: within_edits(
                    a["text"], b["text"], edits, (a["codes"], b["codes"])
                ),
            )

        def merge_components(roots: Column, entry_idx: Column) -> Column:
            entry = F.col("seats")[entry_idx]

            def add_matching_root(connected: Column, partner_idx: Column) -> Column:
                is_new_match = F.when(
                    ~F.array_contains(connected, roots[partner_idx]),
                    is_match(entry, F.col("seats")[partner_idx]),
                )
                return F.when(
                    is_new_match, F.concat(connected, F.array(roots[partner_idx]))
                ).otherwise(connected)

            def relabel_roots(connected: Column) -> Column:
                return F.transform(
                    roots,
                    lambda root: F.when(
                        F.array_contains(connected, root), connected[0]
                    ).otherwise(root),
                )

            # Check the partners closest in length first, since they are the most likely to match.
            partner_indices = F.sort_array(
                F.transform(
                    entry["partners"],
                    lambda form_id: F.array_position("forms", form_id) - 1,
                ),
                False,
            )
            return F.ifnull(
                F.aggregate(
                    partner_indices,
                    F.array(roots[entry_idx]),
                    add_matching_root,
                    relabel_roots,
                ),
                roots,
            )

        codes = character_codes(F.col("text")).alias("codes")
        encoded_df = seats.select(
            "tile", "length", "form", "group", "partners", "text", codes
        )
        tiles_df = (
            _group_by_tile(encoded_df)
            .select(F.sort_array("seats").alias("seats"))
            .selectExpr("*", "seats.form AS forms")
        )
        roots = F.aggregate(
            F.sequence(F.lit(0), F.size("seats") - 1),
            F.col("seats.group"),
            merge_components,
        )
        edges = F.zip_with(
            "seats.group",
            roots,
            lambda group, root: F.struct(group.alias("a"), root.alias("b")),
        )
        return tiles_df.select(F.inline(edges)).filter("a != b")

    def _in_waves(
        self,
        compare: Callable[[DataFrame], DataFrame],
        seats: MaterializedTable,
        content: Column,
        task_chars: int,
        assign_tiles: Callable[[DataFrame], DataFrame] = lambda seats: seats,
    ) -> DataFrame:
        """Add the text-derived `content` column to the entries, partition them by tile and apply `compare` in waves.

        `assign_tiles` is reapplied for each wave, so the members of all tiles are never materialized at once. With
        multiple waves, each is checkpointed so that its shuffle files are cleaned up before the next one starts.
        """
        n_waves = 1 + seats.measures["n_chars"] // self._wave_chars
        n_tasks = self._n_cores + seats.measures["n_chars"] // n_waves // task_chars
        content_df = self._texts(seats).select("seats", content)

        def run_wave(wave: int, df: DataFrame) -> DataFrame:
            tiled_df = assign_tiles(
                df.select("*", F.inline_outer("seats")).drop("seats")
            )
            # Tiles are small but compute-intensive, so adaptive query execution must not coalesce their partitions.
            return compare(
                tiled_df.filter(F.pmod("tile", F.lit(n_waves)) == wave).repartition(
                    n_tasks, "tile"
                )
            )

        if n_waves == 1:
            return run_wave(0, content_df)
        content_df = materialize(content_df)
        results = [
            stored(run_wave(wave, content_df), seats.n_rows // n_waves).rows
            for wave in range(n_waves)
        ]
        return reduce(DataFrame.union, results)

    def _texts(self, seats: MaterializedTable) -> DataFrame:
        """Fetch the normalized `text` of each form in `seats` from its source line."""
        entry = F.struct(*seats.rows.drop("place").columns).alias("seat")
        by_document_df = seats.rows.groupBy("place.key").agg(
            F.collect_list(F.struct("place.line", entry)).alias("wanted")
        )
        lines_df = self._lines.join(
            by_document_df.hint("broadcast" if seats.is_small else "merge"), "key"
        )
        line_entries = F.expr(
            "filter(wanted, entry -> entry.line = line).seat AS seats"
        )
        return _normalize_lines(
            lines_df, F.expr("array_contains(wanted.line, line)"), line_entries
        ).select("seats", "text")


def _members(forms: DataFrame) -> DataFrame:
    """Explode each form to one row per `bucket`, with its `earlier` buckets and the tile capacity it uses (`n_seats`)."""
    exploded_df = forms.selectExpr(
        "*",
        f"1 + length DIV {_SEAT_CHARS} AS n_seats",
        "posexplode(buckets) AS (rank, bucket)",
    )
    return exploded_df.withColumn("earlier", F.expr("slice(buckets, 1, rank)")).drop(
        "buckets", "rank"
    )


def _replicate_to_tiles(seats: DataFrame) -> DataFrame:
    """Replicate each entry once per `opposite` block, adding the block pair's `tile` ID and the entry's `side`."""
    ranges_df = seats.select("*", F.inline("opposite"))
    return ranges_df.selectExpr(
        "*", "explode(sequence(low, high)) AS other"
    ).selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
        *seats.drop("bucket", "block", "opposite").columns,
    )


def _measure_tile_entries(
    seats: DataFrame, n_tiles: Column | int = 1
) -> MaterializedTable:
    return MaterializedTable(
        seats, n_chars=F.zeroifnull(F.sum(F.col("length") * n_tiles))
    )


def _group_by_tile(seats: DataFrame) -> DataFrame:
    return seats.groupBy("tile").agg(
        F.collect_list(F.struct(*seats.drop("tile").columns)).alias("seats")
    )


def _remove_lines(documents: DataFrame, text_col: str) -> DataFrame:
    """Drop the lines listed in `removed` from each document's text and flatten the `row` struct."""
    text = F.col("row").getField(text_col)
    split_df = documents.withColumn("lines", F.split(text, "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_idx: F.col("lines")[line_idx]), "\n"
    )
    row = (
        F.col("row")
        .withField(
            text_col, F.when(F.isnull("removed"), text).otherwise(deduplicated_text)
        )
        .withField("n_lines", F.when(text != "", F.size("lines")).otherwise(0))
        .withField("removed_lines", F.ifnull(F.sort_array("removed"), F.array()))
    )
    return split_df.select(row.alias("row")).select("row.*")
