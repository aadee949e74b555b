"""Synthetic edge-case feeds with low-cardinality patient IDs and timestamps to force ties and key collisions,
plus a wide range of missing, whitespace-padded and deliberately malformed values.
"""

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from tests.builders import make_hl7_segment
from wardlake.sources.schemas import EXTRACT_COLUMNS

PATIENTS = [
    "P1",
    "P1",
    "P1",
    " P1\t",
    "P2",
    "P2",
    "P3",
    "p3",
    "Ü4",
    "Unknown",
    "",
    None,
]
VISITS = ["V1", "V2", "V3", " V3", "V4", "V5", "", None]
CLASSES = [
    "I",
    "inpatient",
    " ip ",
    "O",
    "OUTPATIENT",
    "E",
    "ed",
    "OBS",
    "wellness",
    "",
    None,
]
NAMES = ["Doe", "DOE ", "Roé", "O'Poe", "Unknown", "", None]
PLACES = ["North", " north", 'South, "Old"', "霧", "", None]
DRUGS = [
    "Aspirin",
    "aspirin 81 mg",
    "Penicillin (substance)",
    "warfarin",
    "in",
    "100%",
    "a_p",
    "(finding)",
    "",
    None,
]
ALLERGENS = [*DRUGS, "Der f 1", "derp2", "Der p 23", "Fel d 1", "Ara h 2"]
CODES = [
    "314076",
    "1068925",
    "314529007",
    "73595000",
    " 73595000",
    "140",
    "08",
    "8",
    "x1",
    "X1",
    "",
    None,
]
NUMBERS = [
    "0.5",
    "1",
    "1.00005",
    "-12.3456785",
    " 99.995 ",
    "1234.5",
    "1e3",
    "1,000",
    "9" * 20,
    "+7",
    "",
    None,
]

# Offsets from a base timestamp that fall on and around every window boundary. The base timestamp is in
# a daylight saving time gap in the test session's time zone.
BASE = datetime(2023, 10, 1, 2, 30)
STEPS = [
    timedelta(hours=hours, seconds=seconds)
    for hours in (0, 0, 0, 48, -48, 168, 168.5, 720, 1440, 10_269.5, 10_500)
    for seconds in (0, 0, 1, -1)
]
BAD_TIMES = [
    "",
    None,
    "UNK",
    "20230230",
    "2023-02-30",
    "2023-10-01T24:00:00",
    "20231001023000+1900",
    "00000101",
]

# C-CDA section titles, each paired with the section's typical clinical statement type.
TITLES = [
    *(
        (title, "substanceAdministration")
        for title in ("Medications", " MEDICATION list ", "Past medications")
    ),
    *(
        (title, "observation")
        for title in (
            "Results and Vitals",
            "Functional Problems",
            "Social <b>History</b>",
        )
    ),
    *((title, "act") for title in ("Allergies", "Plan", "Care Plan", "Plans", "")),
    ("Immunizations", "substanceAdministration"),
    ("Surgeries", "procedure"),
    ("Encounters", "encounter"),
    ("Plan of Treatment", "organizer"),
    ("Social life", "act"),
]
HEADERS = [
    "Start",
    "start date",
    "END",
    "Description",
    "Allergen",
    "Code",
    "Goal",
    "Plan",
    "Date",
    "Value",
    "Unit",
]
STATEMENTS = [
    "act",
    "observation",
    "observation",
    "procedure",
    "encounter",
    "substanceAdministration",
    "organizer",
]


class RandomFeedGenerator:
    """Generate reproducible random input data from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all_inputs(self) -> dict[str, list[dict]]:
        """Generate rows for every input table, keyed by table name."""
        sizes = {
            "patients": 25,
            "encounters": 60,
            "careplans": 30,
            "allergies": 40,
            "medications": 50,
        }
        sizes |= {"conditions": 20, "immunizations": 60}
        xref_columns = ("hl7_patient_id", "csv_patient_id", "ccda_patient_id")
        return {
            **{entity: self.extract(entity, size) for entity, size in sizes.items()},
            "csv_lines": self.csv_lines(),
            "hl7_lines": [
                row for i in range(8) for row in self.hl7_file(f"hl7/{i}.hl7")
            ],
            "ccda_docs": self.deliveries(),
            "patient_xref": [
                {
                    "mpi_id": f"M{i}",
                    **{name: self.pick(PATIENTS) for name in xref_columns},
                }
                for i in range(3)
            ],
            "allergen_map": [
                {
                    "iuis_code_text": self.pick(ALLERGENS),
                    "normalized_display": self.pick(NAMES),
                }
                for _ in range(8)
            ],
        }

    def word(self, choices: list) -> str:
        return self.pick(choices) or ""

    def some(self, factory: Callable[[], str], max_count: int) -> str:
        return "".join(factory() for _ in range(self.random.randint(0, max_count)))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 8)

    def time(self, *formats: str) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(BAD_TIMES)
        return (BASE + self.pick(STEPS)).strftime(self.pick(formats))

    def csv_time(self) -> str | None:
        return self.time(
            "%Y-%m-%dT%H:%M:%SZ",
            " %Y-%m-%d %H:%M:%S\n",
            "%Y-%m-%dT%H:%M:%S-00:30",
            "%Y-%m-%d",
        )

    def compact_time(self) -> str:
        return (
            self.time(
                *["%Y%m%d%H%M%S"] * 4,
                "%Y%m%d%H%M%S+0530",
                "%Y%m%d",
                "%Y%m%d%H%MZ",
                "%Y%m%d%H%M%S.1",
            )
            or ""
        )

    def extract(self, entity: str, size: int) -> list[dict]:
        pools = {
            "id": PATIENTS if entity == "patients" else VISITS,
            "patient": PATIENTS,
            "encounter": VISITS,
        }
        pools |= {
            "encounterclass": CLASSES,
            "code": CODES,
            "description": ALLERGENS,
            "city": PLACES,
        }
        pools |= {
            "reasondescription": ["call", " Follow-Up", "Follow-up visit", "", None]
        }
        pools |= {
            "gender": ["M", "female", "nb", "X", "", None],
            "allergy_type": ["Drug", "FOOD", "", None],
        }
        pools |= dict.fromkeys(
            ("lat", "lon", "income", "healthcare_expenses", "healthcare_coverage"),
            NUMBERS,
        )

        def generate_value(column: str) -> str | None:
            return (
                self.csv_time()
                if column.endswith(("_raw", "date"))
                else self.pick(pools.get(column, NAMES))
            )

        rows = [
            {column: generate_value(column) for column in EXTRACT_COLUMNS[entity]}
            for _ in range(size)
        ]
        for row_num, row in enumerate(rows, start=2):
            row |= {
                "src_filename": f"csv/{self.pick([2023, 2024])}-01-01/a/{entity}.csv",
                "src_row_number": row_num,
            }
        return self.with_repeats(rows)

    def csv_lines(self) -> list[dict]:
        tokens = [",", ",", ",", '"', '""', "North", " Doe ", "NULL", "\\", "007"]
        rows = [
            {"src_filename": f"csv/a/{name}", "src_row_number": row_num}
            | {"raw_line": self.some(lambda: self.pick(tokens), 14) or None}
            for name in (
                "providers.csv",
                "organizations.csv",
                "payers.csv",
                "supplies.csv",
                "other.csv",
                "payers",
            )
            for row_num in range(1, 25)
        ]
        return self.with_repeats(rows)

    def hl7_file(self, filename: str) -> list[dict]:
        load_ts = datetime(self.pick([2023, 2024]), 1, 1)
        return [
            {
                "filename": filename,
                "file_row_number": 3 * i + 1,
                "line": self.hl7_line(),
                "load_ts": load_ts,
            }
            for i in range(60)
        ]

    def hl7_line(self) -> str | None:
        word, time = self.word, self.compact_time
        order_id = word(["O1", "O1", " O2", "O2", "O3", ""])
        name = f"{word(NAMES)}^{word(NAMES)}"
        provider = f"{word(['D1', 'D2', ' ', ''])}^{name}"
        patient_ids = "~".join(
            f"{word(PATIENTS)}^^^{word(['A', 'B', ''])}^{word(['MR', 'PI', 'RI', 'mr', 'SS'])}"
            for _ in range(self.random.randint(0, 3))
        )
        room = word(["- 12", "12b", "--", "9" * 19])
        segment_fields = {
            "MSH": {9: word(["M1", "M2", "M3", "M4", " M4", ""])},
            "PID": {
                3: patient_ids,
                5: name,
                7: time(),
                8: word(["F", "m", ""]),
                11: f" 1 Main ^Flat^{word(PLACES)}",
            },
            "EVN": {1: word(["A03", "ADT^A03 ", "a03", "A01"]), 2: time(), 6: time()},
            "PV1": {
                2: word(CLASSES),
                3: f"ICU^{room}^^{word(PLACES)}^^^^^{word(PLACES)}",
            }
            | {
                self.pick([7, 8, 17]): provider,
                10: "MED^ general  éye-CARE ",
                19: word(VISITS),
                44: time(),
                45: time(),
            },
            "AL1": {
                2: f"DA^{word(['Drug allergy', 'Environment', 'Miscellaneous contraindication', ''])}",
                6: time(),
            }
            | {
                3: f"{word(ALLERGENS)}^{word(ALLERGENS)}",
                4: f"^{word(['Severe', ' mod', 'MILD', 'not severe', ''])}",
            }
            | {5: word(["Rash~Hives", "~Rash", "Hives", ""])},
            "DG1": {3: word(CODES), 5: time()},
            "IN1": {
                2: f"{word(CODES)}^{word(PLACES)}",
                3: word(CODES),
                4: word(PLACES),
                18: time(),
                24: time(),
            },
            "GT1": {3: name, 8: time(), 12: "000-00-0000"},
            "ORC": {1: word(["NW", " NW", "CA"]), 2: order_id, 9: time(), 12: provider},
            "OBR": {
                2: order_id,
                7: self.pick([time(), ""]),
                25: word(["X", "x ", "F"]),
            },
            "OBX": {
                3: word(["G", ""]),
                5: word(["1", "1 ", ""]),
                8: word(["N", "H", ""]),
                14: time(),
            },
            "NTE": {3: "a^b~c\\T\\"},
        }
        segment_type = self.pick([*segment_fields, "MSH", "PID", "PV1"])
        line = make_hl7_segment(segment_type, segment_fields[segment_type])
        return self.pick(
            [
                *[line] * 25,
                line[: len(line) // 2],
                line.lower(),
                segment_type,
                "NULL",
                "",
                None,
            ]
        )

    def deliveries(self) -> list[dict]:
        rows = [
            {
                "file_name": f"ccda/{i}.xml",
                "doc": self.document(),
                "load_ts": datetime(2022 + version, 6, 1),
            }
            for i in range(60)
            for version in range(self.random.randint(1, 3))
        ]
        return self.with_repeats(rows)

    def element(self, name: str, content: str = "", **attributes: str | None) -> str:
        attrs_xml = "".join(
            f" {key}={quoteattr(value)}"
            for key, value in attributes.items()
            if value is not None
        )
        name = self.pick([name, name, name, f"v3:{name}"])
        return (
            f"<{name}{attrs_xml}>{content}</{name}>"
            if content
            else f"<{name}{attrs_xml}/>"
        )

    def nested(self, path: str, content: str) -> str:
        for name in reversed(path.split("/")):
            content = self.element(name, content)
        return content

    def text(self, choices: list) -> str:
        word = self.word(choices)
        return self.pick(
            [
                escape(word),
                f"<![CDATA[{word}]]>",
                f" <!-- <td> --><content>{escape(word)}</content>&#10;",
            ]
        )

    def coded(self, name: str) -> str:
        original_text = self.some(
            lambda: self.element("originalText", self.text(DRUGS)), 1
        )
        coding = {
            "code": self.pick(CODES),
            "displayName": self.pick(DRUGS),
            "codeSystemName": self.pick(PLACES),
        }
        return self.element(
            name,
            original_text,
            **coding,
            codeSystem="2.999",
            value=self.pick(NUMBERS),
            unit="kg",
        )

    def statement(self, preferred_type: str, depth: int) -> str:
        def make_bound(name: str) -> str:
            return self.some(
                lambda: self.element(
                    name, value=self.pick([*[self.compact_time()] * 5, None])
                ),
                2,
            )

        def make_entity() -> str:
            return self.some(lambda: self.coded("code"), 1) + self.element(
                "name", self.text(DRUGS)
            )

        statement_type = self.pick(
            [preferred_type, preferred_type, self.pick(STATEMENTS)]
        )
        ts = self.pick([self.compact_time(), None, ""])
        children = [
            self.some(
                lambda: self.element(
                    "effectiveTime", make_bound("low") + make_bound("high"), value=ts
                ),
                3,
            ),
            self.some(lambda: self.coded("code"), 2),
            self.some(lambda: self.coded("value"), 2),
            self.some(
                lambda: self.nested(
                    "consumable/manufacturedProduct/x/manufacturedMaterial",
                    make_entity(),
                ),
                2,
            ),
            self.some(
                lambda: self.nested(
                    "participant/participantRole/playingEntity", make_entity()
                ),
                1,
            ),
        ]
        if depth:
            tag = "component" if statement_type == "organizer" else "entryRelationship"
            children.append(
                self.some(
                    lambda: self.element(
                        tag, self.statement(self.pick(STATEMENTS), depth - 1)
                    ),
                    2,
                )
            )
        return self.element(
            statement_type, "".join(self.random.sample(children, len(children)))
        )

    def narrative(self) -> str:
        cells = [
            *DRUGS,
            "http://terms.example  a 42",
            "http://terms.example",
            self.csv_time(),
            self.compact_time(),
        ]

        def make_row(cell_tag: str, choices: list) -> str:
            return self.element(
                "tr", self.some(lambda: self.element(cell_tag, self.text(choices)), 6)
            )

        header = self.pick(
            [
                self.element("thead", make_row("th", HEADERS)),
                make_row("td", HEADERS),
                "",
            ]
        )
        rows = self.some(lambda: make_row("td", cells), 3)
        table = self.element(
            "table", header + self.pick([rows, self.element("tbody", rows)])
        )
        items = self.nested(
            "list/item",
            self.text(DRUGS) + self.some(lambda: self.nested("list/item", "inner"), 1),
        )
        return self.element(
            "text",
            self.pick(
                [table, self.element("paragraph", table) + items, items, "Nothing"]
            ),
        )

    def section(self, depth: int) -> str:
        title, entry_type = self.pick(TITLES)
        content = self.element("title", title)
        content += self.element(
            "code", code=self.pick([*["1"] * 10, " 48765-2", "18776-5", None])
        )
        content += self.element(
            "templateId",
            root=self.pick([*["2.999"] * 15, "2.16.840.1.113883.10.20.22.2.10"]),
        )
        content += self.some(self.narrative, 2)
        entries = self.some(
            lambda: self.element(
                "entry", self.some(lambda: self.statement(entry_type, 1), 2)
            ),
            2,
        )
        content += entries * self.pick([1, 1, 2])
        return self.nested(
            "component/section",
            content + (self.some(lambda: self.section(0), 1) if depth else ""),
        )

    def document(self) -> str | None:
        def make_id(extensions: list) -> str:
            authority = self.pick(["North", "", None])
            root = self.pick(["2.999", "", None])
            return self.element(
                "id",
                root=root,
                extension=self.pick(extensions),
                assigningAuthorityName=authority,
            )

        name = self.element(
            "name",
            self.element("given", self.text(NAMES))
            + self.element("family", self.text(NAMES)),
        )
        birth_time = self.element("birthTime", value=self.compact_time())
        role = self.some(lambda: make_id(PATIENTS), 3) + self.nested(
            "addr/city", self.text(PLACES)
        )
        role += self.some(
            lambda: self.element(
                "telecom", value=self.pick(["tel: 555", "tel:", "mailto:a@b", None])
            ),
            3,
        )
        role += self.element(
            "patient",
            name + birth_time + self.element("administrativeGenderCode", code="F"),
        )
        content = self.some(lambda: make_id(["D1", "D1", "D2", None]), 1)
        content += self.nested("recordTarget/patientRole", role)
        content += self.nested(
            "component/structuredBody", self.some(lambda: self.section(1), 8)
        )
        root = self.pick(
            [
                *["ClinicalDocument"] * 12,
                "v3:ClinicalDocument",
                "MyClinicalDocument",
                "clinicaldocument",
            ]
        )
        xml = f'<?xml version="1.0"?>\n<{root} xmlns="urn:hl7-org:v3" xmlns:v3="urn:hl7-org:v3">{content}</{root}>\n'
        malformed_docs = [
            xml[:-30],
            xml + "<again/>",
            xml.replace("<title>", "<title>&"),
            " ",
            None,
        ]
        return self.pick([xml] * 30 + malformed_docs)
