"""Writes DataFrames as the members of one JSON document.

Spark serialises the records to part files, which are then streamed into the document in order, so no
task or process ever holds a whole member in memory.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import run_in_parallel
from tripmart.sources import files, scratch


@dataclass(frozen=True)
class JsonMember:
    """A DataFrame to serialise as a JSON array of records, or as one object if ``single`` is set."""

    rows: DataFrame
    single: bool = False


def write_document(
    spark: SparkSession, path: str, content: JsonMember | Mapping[str, JsonMember]
) -> None:
    """Write a JSON object with the given members, or one member as the top-level value. Row order is preserved."""
    is_top_level = isinstance(content, JsonMember)
    members = {"": content} if is_top_level else content
    with scratch.temporary_folder(spark, "document") as folder:
        part_folders = {name: f"{folder}/{index}" for index, name in enumerate(members)}
        run_in_parallel(
            spark,
            *(
                partial(_write_json_records, members[name].rows, part_folders[name])
                for name in members
            ),
        )
        with files.create(spark, path) as output:
            for index, (name, member) in enumerate(members.items()):
                if not is_top_level:
                    output.write(("," if index else "{") + json.dumps(name) + ":")
                output.write("" if member.single else "[")
                _concatenate_part_files(spark, part_folders[name], output)
                output.write("" if member.single else "]")
            output.write("\n" if is_top_level else "}\n")


def _write_json_records(rows: DataFrame, folder: str) -> None:
    rows.selectExpr(
        "concat(',', to_json(struct(*), map('ignoreNullFields', 'false')))"
    ).write.text(folder)


def _concatenate_part_files(
    spark: SparkSession, folder: str, output: files.OutputFile
) -> None:
    """Append the part files to ``output``, skipping the first record's leading comma."""
    bytes_copied = 0
    for name in files.glob_paths(spark, folder, "part-*"):
        bytes_copied += output.copy_from(
            f"{folder}/{name}", skip_bytes=0 if bytes_copied else 1
        )
