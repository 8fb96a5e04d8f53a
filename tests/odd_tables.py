"""Small hand-written tables of edge cases. All names and corrupt files are synthetic."""

from datetime import date, timedelta
from itertools import cycle, product

import pyarrow.parquet as pq

from rosterlink.schemas import TABLE_SCHEMAS
from tests.builders import (
    NOON,
    RawXmlCell,
    arrow_table,
    profile_page,
    search_page,
    workbook,
)
from tests.model.rules import SITE_ROOT, search_url

LONG_NAME = (
    "Bartholomé Anastasio Wenceslas Maximilien Fulgence Onésime Tancrède de Rochambert"
)
NAMES = [
    *(
        "Émile Varnier",
        "VARNIER Emile",
        "emile\xa0varnier",
        " Emile  Varnier\n",
        "Emile Vernier",
    ),
    *(
        "Émile-Varnier",
        "Varnier",
        "Emilee Varnierr",
        "Emile Wxqywxq",
        "Luc Marre",
        "Luc Mare",
    ),
    *(
        "Noe Martin",
        "Noe Marin",
        "Jan van Oster",
        "Luc DE MARRE",
        "Paul J. Roux",
        "Søren Kjær",
    ),
    *(
        "Ana Straße",
        "TAVINHO",
        "-Ana-Bel-",
        "Ana Ana Ana",
        "Léo Bal",
        " Léo Ba ",
        "Иван Петров",
    ),
    *(
        "",
        " \t",
        None,
        "-------",
        "😀😀😀😀",
        'Zé "Q", a\\b',
        LONG_NAME,
        LONG_NAME.replace("n", "", 3),
    ),
]
DATES = [
    *(
        "25 août 1996",
        "25 AOÛT 1996",
        "25-Aug-1996",
        "08/25/1996",
        "1996-8-25",
        "25  8\t1996",
    ),
    *(
        "01/02/1996",
        "2.1.1996",
        "\xa01 février 1996 ",
        "20 déc. 1998",
        "1996-08-25 00:00:00",
    ),
    *(
        "29/02/2000",
        "31/02/2020",
        "25 aout 1996",
        "1/2/96",
        "1/1/0000",
        "1/1/0987",
        "",
        " ",
        None,
    ),
    "1/1/2030",
]
VALUES = [
    "12.5",
    "12",
    "12.0",
    "-1",
    "0",
    "0.75",
    "NaN",
    "12,5",
    "3\n",
    "",
    None,
    "40",
    "12.5",
]


def _timestamp_at(**offset):
    return NOON + timedelta(**offset)


def _rosters():
    clubs = cycle(["FC Étoile", "fc etoile", None, "AS Autre", "", "Клуб"])
    rows = [
        {
            "source_file": source_file,
            "nom": name,
            "club": next(clubs),
            "poste": "Milieu" if i % 3 else None,
            "remarque": 'a "b"\r\nc' if i % 5 == 0 else None,
            "received_at": _timestamp_at(days=-4 * i, hours=11),
        }
        for i, (source_file, name) in enumerate(
            product(["b.xlsx", "É/a.xls", "Z.xlsx"], NAMES)
        )
    ]
    return rows + [{"source_file": "vide.xlsx"}] + [{"nom": NAMES[0]}] * 30


def _catalog():
    columns = (
        "player_name",
        "value_text",
        "club",
        "birth_date",
        "contract_end",
        "href",
    )
    players = [
        (
            "Émile Varnier",
            "2,00 mio. €",
            "AS Autre",
            "25 août 1996",
            "30 juin 2025",
            "/p/1",
        ),
        (
            "Emile Varnier",
            "50,00 mio. €",
            "FC Etoile",
            "25 août 1996",
            "8 juil. 2025",
            "p/9",
        ),
        ("EMILE VARNIER", "50,00 mio. €", None, None, "-", "../p/8?x=./..#y"),
        (
            "Émile Varnier Junior",
            "5 mio.",
            "",
            "1 février 1996",
            "8 juil. 2025",
            "/fr/../p/3",
        ),
        (
            "Émile Paul Varnier",
            "5000K",
            "Клуб",
            "2 janvier 1996",
            "9 juil. 2025",
            "//x.example/./a",
        ),
        ("Émile Vernier", "1.5 mio.", "FC Étoile", "20 déc. 1998", "", None),
        ("Noe Mertin", "750\xa0K €", "AS Autre", "29 février 2000", "8 janv. 2025", ""),
        ("Noe Merin", "1,2 mrd.", None, "?", None, "https://joueurs.example/p/2"),
        ("Soren Kjaer", "0,85 K", None, "", "7 janv. 2025", "?page=2"),
        ("Ana", None, "AS Autre", "25 août 1996", "1 mai 2025", "#top"),
        ("Tavinho", "-", None, None, "30 juin 2025", "a/b/.."),
        ("Иван Петров", "3 mio.", None, "25 août 1996", None, "/p/4"),
        (None, "3 mio.", None, "25 août 1996", None, "/p/1"),
        (LONG_NAME, "12345678 mio.", None, "25 août 1996", None, "/p/5"),
    ]
    rows = [dict(zip(columns, player), poste="Milieu") for player in players]
    retired_player = {
        "player_name": "Luc Marre",
        "status_text": "LucFin de carrière",
        "href": "/p/2",
    }
    return rows + [
        {**retired_player, "value_text": "9 mio.", "contract_end": "1 mai 2025"}
    ]


def _search_pages():
    varnier_html = search_page(
        ("Émile Varnier", "/p/1", "2,00 mio. €"),
        ("Emile Varnier", "/p/9", "50,00 mio. €"),
        ("Émile Varnier Junior", "./p/3", "6,00 mio. €"),
        ("Émile Vernier", "/p/6", "90,00 mio. €"),
        ("Иван", "", "-"),
    )
    retired_html = search_page(("Luc Marre", "/p/2", "-", "Fin de carrière"))
    snapshots = [
        ("emile varnier", varnier_html, 0),
        ("emile varnier", None, 1),
        ("varnier", varnier_html, -30),
        ("emile", varnier_html, -30),
        ("emile", varnier_html[: varnier_html.index("90,00") - 9], -30),
        ("luc", retired_html, 0),
        ("martin", search_page(("Noe Mertin", "/p/7", "750 K €")), -1),
        ("martin", "<p>Aucun résultat", 0),
        ("tavinho", search_page(("Tavinho", "/p/10", "1 K")), 0),
        ("oster", None, 0),
        (" ana bel ", search_page(("Ana Bel", "/p/1", "")), 0),
        ("roux", "", 0),
        ("rochambert de anastasio", search_page((LONG_NAME, "/p/1", "3 K")), 0),
        ("ana ana", "", 0),
        ("luc luc", retired_html, 0),
    ]
    return [
        {
            "url": search_url(query),
            "html": html,
            "fetched_at": _timestamp_at(hours=hours),
        }
        for query, html, hours in snapshots
    ]


def _profile_pages():
    snapshots = [
        (1, profile_page("25 août 1996", "30 juin 2025"), -9),
        (1, profile_page("25 août 1996", "30/06/2025"), -8),
        (1, profile_page("", "-"), -7),
        (1, profile_page("26 août 1996", "31 déc. 2027"), -6),
        (1, profile_page(None, "30 juin 2026"), -6),
        (1, None, 0),
        (2, profile_page("1 mai 1980", "30 juin 2020"), 0),
        (3, profile_page(None, None), 0),
        (6, None, 0),
        (10, "", -1),
    ]
    return [
        {
            "url": f"{SITE_ROOT}/p/{profile_id}",
            "html": html,
            "fetched_at": _timestamp_at(days=days),
        }
        for profile_id, html, days in snapshots
    ]


def _report_rows():
    run_dates = cycle(
        [
            "08/01/2025",
            "2024-11-30",
            "15/12/2024",
            "1/10/2024",
            "#REF!",
            "20/11/2024",
            None,
        ]
    )
    review_flags = cycle(
        [None, "A verifier", None, "A verifier ", "a verifier", "", 'vu\r\n"x",\\' * 9]
    )
    names = cycle(NAMES[:4] * 3 + NAMES)
    birth_dates = cycle(DATES[:9] * 2 + DATES)
    values = cycle(VALUES)
    rows = [
        {
            "source_file": ("z.xlsx", "é/../b.xlsx", "Z.xlsx")[i % 3],
            "nom": next(names),
            "dob": next(birth_dates),
            "run_date": next(run_dates),
            "valeur": next(values),
            "nom2": (None, "", " X ")[i % 3],
            "fin_contrat": None,
            "controle": next(review_flags) if i % 2 else "A verifier",
            "received_at": _timestamp_at(days=-(i % 11) * 8, hours=11),
        }
        for i in range(260)
    ]
    return (
        rows
        + rows[:20]
        + [{**row, "source_file": "a.xlsx", "received_at": NOON} for row in rows]
    )


def _results():
    return [
        {"input_name": NAMES[0], "matched_name": "Émile Varnier", "market_value": 2.0},
        {
            "input_name": NAMES[1],
            "matched_name": "Luc Marre",
            "birth_date": "1 mai 1980",
        },
        {"input_name": "Luc Marre", "matched_name": "Luc Mare", "contract_end": "?"},
        {"input_name": "Luc Mare", "matched_name": "Noe Mertin", "market_value": -1.0},
        {
            "input_name": "Noe Martin",
            "matched_name": "x",
            "review": "A verifier",
            "error_text": "!",
        },
        {"input_name": "Luc DE MARRE", "matched_name": "", "review": ""},
        {"input_name": "Paul J. Roux", "player_status": "inconnu", "error_text": ""},
        {
            "input_name": "TAVINHO",
            "matched_name": " ",
            "player_status": "inconnu",
            "market_value": 1,
        },
        {"input_name": "", "matched_name": "Ana"},
        {"input_name": "Иван Петров", "matched_name": "Ivan Petrov"},
    ]


def _result_store():
    ages_seconds = cycle([3600, 3600.000001, -5, 10, 0, 86400 * 9, 1])
    rows = _results() + [{"input_name": "Absent Desrosters"}]
    return [
        {**row, "resolved_at": _timestamp_at(seconds=-next(ages_seconds))}
        for row in rows
    ]


def _result_log():
    same_key_updates = [
        {"input_name": NAMES[0], "matched_name": name} for name in NAMES[:12]
    ]
    rows = [
        {
            **row,
            "result_id": 100 - i,
            "run_id": i % 3,
            "resolved_at": _timestamp_at(minutes=i // 2 * 25 - 200),
            "received_at": _timestamp_at(
                minutes=i // 2 * 25 - 200 + (0, 60, 61, 4000)[i % 4]
            ),
        }
        for i, row in enumerate(
            _results()[1:] + same_key_updates + [{"error_text": "Nom absent"}]
        )
    ]
    names = "Anne Quillard", "Boris Wojcek", "Chloé Thumpf", "Diego Vasquez"
    misaligned_rows = [
        {
            "input_name": input_name,
            "matched_name": matched_name,
            "result_id": i,
            "run_id": 9,
        }
        for i, (input_name, matched_name) in enumerate(zip(names, names[1:]), start=200)
    ]
    return rows + rows[::4] + misaligned_rows


def _workbook_files(headers: list, rows: list[list]):
    valid_workbook = workbook(headers, *rows)
    return [
        {
            "file_path": path,
            "file_bytes": content,
            "modified_at": _timestamp_at(days=-i),
        }
        for i, (path, content) in enumerate(
            {
                "a.xlsx": valid_workbook,
                "équipe B/.copie.XLS": valid_workbook,
                "b.Xlsx": workbook(headers[::-1], rows[0][::-1], decoy_first=True),
                "_titres.xlsx": workbook(headers),
                "minuscules.xls": workbook(["nom", "DOB ", "DATE"], ["x"]),
                "sans lignes.xlsx": workbook(),
                "coupé.xlsx": valid_workbook[: len(valid_workbook) // 2],
                "~$a.xlsx": b"\x05poste",
                "vide.xlsx": b"",
                "ancien.xlsx": bytes.fromhex("D0CF11E0A1B11AE1") + b"damaged",
                "a.xlsx.bak": valid_workbook,
                "a.xlsx\n": valid_workbook,
            }.items()
        )
    ]


def _roster_files():
    rich_text_cell = RawXmlCell(
        ' t="inlineStr"><is><r><t>Luc </t></r><r><t>Marre</t></r></is>'
    )
    names = [
        *NAMES[:15],
        None,
        12,
        2.5,
        True,
        date(2024, 2, 3),
        "N/A",
        " ",
        rich_text_cell,
    ]
    rows = [["vieux", "FC", name, "sans titre", "autre"] for name in names]
    rows += [[], [None, None, RawXmlCell(' t="e"><v>#REF!</v>')], [""]]
    return _workbook_files(["NOM_INVERSE", "CLUB", "NOM", None, "NOM"], rows)


def _report_files():
    values = cycle(
        [12.5, 12.0, "12.0", RawXmlCell("><f>1-2</f><v>-1</v>"), 0.00001, "nan", None]
    )
    rows = [
        ["Émile", dob, "08/01/2025", next(values), "X", 1]
        for dob in DATES + [date(1996, 8, 25)]
    ]
    return _workbook_files(
        ["NOM", "DOB", "DATE", "VALEUR", "NOM2", "AUTRE"], rows + [[], rows[0]]
    )


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "rosters": _rosters(),
        "player_catalog": _catalog(),
        "search_pages": _search_pages(),
        "profile_pages": _profile_pages(),
        "report_rows": _report_rows(),
        "result_store": _result_store(),
        "result_log": _result_log(),
        "roster_files": _roster_files(),
        "report_files": _report_files(),
        "reviewed_pairs": [
            {
                "input_name": name,
                "candidate_id": (3, 14, 6, 99, 3)[i % 5],
                "candidate_name": NAMES[i * 7 % len(NAMES)],
                "is_match": (False, True, None, False, False, False, False)[i % 7],
                "reviewed_at": _timestamp_at(days=-(i % 4) * 60),
            }
            for i, name in enumerate(NAMES * 4)
        ],
        "reviewed_surnames": [
            {
                "nom": name,
                "family_name": family_name,
                "reviewed_at": _timestamp_at(days=-(i % 2)),
            }
            for name in NAMES[::2]
            for i, family_name in enumerate(
                [*(name or "").split(), None, " ", "Stranger"]
            )
        ],
    }


def write_tables(folder, tables: dict[str, list[dict]]) -> str:
    """Write each table in TABLE_SCHEMAS to the folder as Parquet; omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)
