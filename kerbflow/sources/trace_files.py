"""Read XML trace files into a table of timesteps.

A location is a file, or a directory of consecutive files ordered by name. Subdirectories named
``run_id=<n>`` hold separate runs; without them, all files belong to run 0.

Spark's XML source reads each file in a single task. Splitting the text on ``<timestep`` lets tasks
read a file in parallel, and means a truncated file corrupts only its last element. If the delimiter
occurs inside a comment, a CDATA section or a longer tag name, the fragments are reassembled. Only
the affected files are shuffled for reassembly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.markup import (
    SECTION_DELIMITERS,
    find_unclosed_section,
    strip_sections,
    element_tail_pattern,
    extract_section_delimiters,
)
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.sequences import PRECEDING_ROWS_FRAME, with_running_sum
from kerbflow.sources.storage import checkpoint

_TIMESTEP_DELIMITER = "<timestep"
# Matches the text after the delimiter in a timestep start tag, but not an XML prolog or a longer tag name.
_TAG_REMAINDER_PATTERN = r"^(\s*/?>|\s+([^\s<]|\z))"
# Trailing text is kept with the element, which makes the element malformed.
_STEP_REMAINDER_PATTERN = element_tail_pattern("timestep") + r"(?:[ \t]*+[^<\s])?"
_RUN_PARTITION_PATTERN = r"/run_id=(-?\d+)/[^/]*\z"


def read_trace_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the timesteps from the trace files at ``location``; see :func:`extract_timesteps`."""
    return extract_timesteps(
        _select_fragments(
            spark.read.text(
                location, lineSep=_TIMESTEP_DELIMITER, recursiveFileLookup=True
            )
        )
    )


def stream_trace_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream XML fragments from files added to a directory. Apply :func:`extract_timesteps` to each micro-batch."""
    return _select_fragments(
        spark.readStream.text(
            location, lineSep=_TIMESTEP_DELIMITER, recursiveFileLookup=True
        )
    )


def extract_timesteps(fragments: DataFrame) -> DataFrame:
    """Return one row per ``timestep`` element: ``run_id, block, step_id, step_xml``.

    Within a run, ``(block, step_id)`` increases in file order. A block is one input split.
    """
    fragment = F.col("piece")
    ends_in_section = (fragment.contains("<!") | fragment.contains("<?")) & (
        find_unclosed_section(fragment) != ""
    )
    has_unmatched_end_tag = ~_is_timestep_start() & fragment.rlike(r"</timestep\s*>")
    files_to_reassemble = (
        fragments.filter(ends_in_section | has_unmatched_end_tag)
        .select("file")
        .distinct()
    )

    indexed = fragments.select(
        "file",
        "run_id",
        "block",
        F.monotonically_increasing_id().alias("step_id"),
        "piece",
    )
    if not files_to_reassemble.isEmpty():
        file_lookup = LookupTable(files_to_reassemble)
        reassembled = _reassemble_fragments(
            checkpoint(file_lookup.join_to(indexed, ["file"], "semi"))
        )
        indexed = file_lookup.join_to(indexed, ["file"], "anti").unionByName(
            reassembled
        )
    step_xml = F.concat(
        F.lit(_TIMESTEP_DELIMITER),
        F.coalesce(F.regexp_substr(fragment, F.lit(_STEP_REMAINDER_PATTERN)), fragment),
    )
    return indexed.filter(_is_timestep_start()).select(
        "run_id", "block", "step_id", step_xml.alias("step_xml")
    )


def _select_fragments(text_df: DataFrame) -> DataFrame:
    run_id = F.regexp_extract(
        "_metadata.file_path", _RUN_PARTITION_PATTERN, 1
    ).try_cast("bigint")
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.zeroifnull(run_id).alias("run_id"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.col("value").alias("piece"),
    )


def _is_timestep_start() -> Column:
    return F.col("piece").rlike(_TAG_REMAINDER_PATTERN)


def _reassemble_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments from each actual timestep start tag up to the next one."""
    flagged = fragments.join(
        _find_fragments_outside_sections(fragments), "step_id", "left"
    )
    start_flag = F.when(F.col("outside") & _is_timestep_start(), 1).otherwise(0)
    steps = with_running_sum(flagged, ["file"], "step_id", start_flag, "step").groupBy(
        "file", "run_id", "step"
    )
    parts = F.col("parts")
    return steps.agg(
        F.sort_array(F.collect_list(F.struct("block", "step_id", "piece"))).alias(
            "parts"
        )
    ).select(
        "file",
        "run_id",
        parts[0]["block"].alias("block"),
        parts[0]["step_id"].alias("step_id"),
        F.array_join(parts["piece"], _TIMESTEP_DELIMITER).alias("piece"),
    )


def _find_fragments_outside_sections(fragments: DataFrame) -> DataFrame:
    """Return ``step_id, outside`` for the fragments that do not start inside a section, such as a comment or CDATA.

    Each block is reduced to an outline of its fragment IDs and section delimiters. The outline yields a
    state transition map, from the section open at the start of the block to the one open at its end.
    Folding the maps of the preceding blocks gives each block's actual start state.
    """
    entry = F.struct(
        "step_id",
        F.concat_ws(" ", "step_id", extract_section_delimiters(F.col("piece"))).alias(
            "marks"
        ),
    )
    outlines = fragments.groupBy("file", "block").agg(
        F.array_join(F.sort_array(F.collect_list(entry))["marks"], " ").alias("outline")
    )

    def prefix_outline(state: Column) -> Column:
        return F.concat_ws(" ", state, "outline")

    states = F.lit(["", *SECTION_DELIMITERS])
    transitions = F.map_from_arrays(
        states,
        F.transform(states, lambda state: find_unclosed_section(prefix_outline(state))),
    )
    prior_transitions = F.collect_list(transitions).over(
        Window.partitionBy("file").orderBy("block").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    start_state = F.aggregate(
        prior_transitions, F.lit(""), lambda state, transition: transition[state]
    )
    start_states = outlines.select("file", "block", start_state.alias("section"))
    fragment_ids = F.regexp_extract_all(
        strip_sections(prefix_outline(F.col("section"))), F.lit(r"\d+"), 0
    ).cast("ARRAY<BIGINT>")
    outlines_with_state = outlines.join(start_states, ["file", "block"])
    return outlines_with_state.select(
        F.explode(fragment_ids).alias("step_id"), F.lit(True).alias("outside")
    )
