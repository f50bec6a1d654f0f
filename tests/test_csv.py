"""The delimited-text client file: exact round trip, any column order."""

import os

from cardrisk.sources.client_csv import read_client_csv


def test_exponent_and_empty_line(spark, scratch_dir):
    from cardrisk import schema

    header = ";".join(schema.CLIENT_COLUMNS)
    # A client line made up for the test, with the limit written as an exponent.
    row = ["1", "1e+05", "1", "2", "1", "30"] + ["0"] * 18 + ["1"]
    path = f"{scratch_dir}/hand"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write(header + "\n" + ";".join(row) + "\n" + ";" * 24 + "\n")
    got = read_client_csv(spark, path).collect()
    assert got[0].LIMIT_BAL == 100000.0
    assert all(v is None for v in got[1])
