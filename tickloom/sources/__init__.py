"""Readers and writers for the raw files the engine receives.

* ``positions`` -- open-position JSON documents
* ``ledger``    -- trade ledger CSV files in their three historical layouts
* ``wide_csv``  -- wide bar snapshot CSV files (three header lines, metric-major)

Raw files arrive as text lines (``file_name, line_no, text``) or whole bodies
(``doc_id, file_name, body``); every parser here is a set of column
expressions over those rows, so parsing is spread across executors and no
file is ever opened on the driver.
"""
