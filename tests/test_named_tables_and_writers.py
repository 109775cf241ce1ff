"""Jobs run again on tables of the caller's, and a row writer of the caller's own."""

from __future__ import annotations

import json
import os
import uuid

from branchflow.plans import files, streams
from branchflow.plans import journal_tables as jt
from branchflow.session import ensure_database, run_table_name
from tests.compare import assert_same_rows


def test_a_second_run_shows_its_own_rows(spark, sf01, odd, duck_sf01, duck_odd):
    ensure_database(spark)
    for job, sql in ((jt.journal_quarantine, jt.JOURNAL_QUARANTINE_SQL), (files.bsms_file_load, files.BSMS_FILE_LOAD_SQL)):
        tables = [run_table_name("first_part"), run_table_name("second_part")]
        assert_same_rows(job(spark, sf01, *tables), duck_sf01, sql)
        assert_same_rows(job(spark, odd, *tables), duck_odd, sql)


class FileWriter:
    """Writes a file of JSON lines per partition and epoch; a replay writes the same file again."""

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition: int, epoch: int) -> bool:
        self.path, self.rows = os.path.join(self.folder, f"{epoch}-{partition}.json"), []
        return True

    def process(self, row) -> None:
        self.rows.append(json.dumps(row.asDict()))

    def close(self, error) -> None:
        part = f"{self.path}.{uuid.uuid4().hex}"
        with open(part, "w") as file:
            file.write("".join(f"{row}\n" for row in self.rows))
        os.replace(part, self.path)


def test_words_go_through_the_callers_writer(spark, odd, duck_odd, tmp_path):
    read = lambda: spark.read.schema(streams.WORD_ROWS).json(f"{tmp_path}/*.json").distinct()
    got = streams.word_messages_row_writer(spark, odd, FileWriter(str(tmp_path)), read, trigger="1 second")
    assert_same_rows(got, duck_odd, streams.WORD_MESSAGES_SQL)
