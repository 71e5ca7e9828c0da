"""The invented bank's drops written as the files they arrive as."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from tests import fixture_bank as bank

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheets: dict[str, str], shared: list[str]) -> bytes:
    """A minimal workbook; each value is the sheetData XML of one sheet."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        entries, rels = [], []
        for number, name in enumerate(sheets, start=1):
            entries.append(f'<sheet name="{name}" sheetId="{number}" r:id="r{number}"/>')
            rels.append(f'<Relationship Id="r{number}" Type="{REL}/worksheet" '
                        f'Target="worksheets/s{number}.xml"/>')
            z.writestr(f"xl/worksheets/s{number}.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData>{sheets[name]}</sheetData></worksheet>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}">{"".join(rels)}</Relationships>')
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buffer.getvalue()


def _letters(index: int) -> str:
    return chr(65 + index)


def sheet_xml(rows: list[list]) -> str:
    """Rows as inline-string and number cells; ``None`` leaves a cell out."""
    out = []
    for number, row in enumerate(rows, start=1):
        cells = []
        for i, value in enumerate(row):
            ref = f"{_letters(i)}{number}"
            if value is None:
                continue
            if isinstance(value, int):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                             f'{escape(str(value))}</t></is></c>')
        out.append(f'<row r="{number}">{"".join(cells)}</row>')
    return "".join(out)


def serial(day: str | None) -> int | None:
    return (dt.date.fromisoformat(day) - dt.date(1899, 12, 30)).days if day else None


def write_bank_drops(folder: str) -> None:
    """The bank's three drops of 1 March 2021 as a text file and two workbooks."""
    lines = ["transaction_id;trans_date;amount;card_num;oper_type;oper_result;terminal"]
    lines += [";".join(row) for row in bank.TRANSACTIONS]
    with open(f"{folder}/transactions_{bank.STAMP}.txt", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    terminals = [["terminal_id", "terminal_type", "terminal_city", "terminal_address"]]
    terminals += [[tid, "POS", city, "made-up street 1"] for tid, city in bank.TERMINALS]
    with open(f"{folder}/terminals_{bank.STAMP}.xlsx", "wb") as out:
        out.write(workbook({"terminals": sheet_xml(terminals)}, []))
    blacklist = [["entry_dt", "passport_num"]]
    blacklist += [[serial(day), passport] for day, passport in bank.BLACKLIST]
    with open(f"{folder}/passport_blacklist_{bank.STAMP}.xlsx", "wb") as out:
        out.write(workbook({"notes": "", "blacklist": sheet_xml(blacklist)}, []))
