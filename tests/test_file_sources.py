"""File sources: CSV exports with Arabic headers, workbooks and registry files.
All file contents here are made up for the tests."""

import datetime as dt
import os
import zipfile

from settlekit.sources.exports import read_registry_files, scan_exports
from settlekit.sources.registry import load_registry


def write_xlsx(path, rows):
    """A minimal workbook: shared strings for text, numbers inline."""
    strings, index = [], {}

    def sid(s):
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    def col(i):
        return chr(65 + i)

    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def test_registry_files(spark, workdir):
    body = '{\n "forms": {"Hall A ": {"code": 5, "name": "n", "DeployDate": "1-1-2024", "RemoveDate": "", "Status": ""}}\n}'
    with open(os.path.join(workdir, "registry.json"), "w", encoding="utf-8") as fh:
        fh.write(body)
    docs = read_registry_files(spark, workdir, "*.json")
    reg = load_registry(docs).collect()
    assert [(r.location, r.machine_code, r.deploy_date) for r in reg] == [("Hall A ", 5, dt.date(2024, 1, 1))]


def test_scan_parquet_and_json_exports(spark, small, workdir):
    from settlekit.sources.tables import read_prints

    prints = read_prints(spark, f"{small}/prints.parquet")
    prints.write.parquet(os.path.join(workdir, "pq"))
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    prints.write.options(**micros).json(os.path.join(workdir, "js"))
    for fmt, folder in (("parquet", "pq"), ("json", "js")):
        got = scan_exports(spark, os.path.join(workdir, folder), fmt, options=micros)
        assert got.exceptAll(prints).count() == 0 and prints.exceptAll(got).count() == 0
