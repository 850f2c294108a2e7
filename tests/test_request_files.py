"""Reading past requests from CSV files against Python's own CSV writer."""

import csv
import os

import pytest

from ledgerline.operators.history import read_request_csv


@pytest.mark.parametrize("n_files", [1, 7])
def test_records_are_numbered_across_files(spark, store, n_files):
    # Made-up requests with all that CSV has to quote.
    texts = ["one, two", 'a "quoted" word', "line\nbreak\n\nand more", "carriage\r\nreturn", "  spaces around  ", "\\", 'ends in \\"',
             "", "Käse für 5 €", "\ttab", "null", "-", '"', "x" * 200_000]
    rows = [[f"mood {i}", "job", "small", f"event, {i}", texts[i % len(texts)]] for i in range(100)]
    os.makedirs(f"{store}/requests")
    for at in range(n_files):
        with open(f"{store}/requests/part-{at}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(["mood", "job", "need_size", "event", "response"])
            writer.writerows(rows[at * 100 // n_files:(at + 1) * 100 // n_files])
    found = read_request_csv(spark, f"{store}/requests").orderBy("id").collect()
    assert [list(r) for r in found] == [[i + 1, *r[:4], r[4] or None] for i, r in enumerate(rows)]
