"""Generate small input tables of dirty data that still conforms to the table schemas.

All data is synthetic, and malformed strings are intentional. Values are sampled from small pools so
that ties, duplicates, cycles and orphaned records occur frequently.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.resources import ENCOUNTER, PATIENT, RESOURCES, Resource
from chartlake.schemas import INPUT_TABLE_SCHEMAS

IDS = [*map(str, range(1, 15)), "01", " 1", "a", "A", "é", "😀", "\uffff"]
INVALID_IDS = [None, "", "\u3000"]
TEXTS = [None, "", " ", "Elm", "elm", "\tElm\n", "Öl", "😀", "a||b", 'say "x"']
TIMES = [
    None,
    "",
    "junk",
    "2025-02-30",
    "2025",
    "2025-03",
    "1969-12-31T23:59:59.5Z",
    "2025-03-09",
    " 2025-03-09T00:00:00",
]
TIMES += [
    "2025-03-09T09:00:00+09:00",
    "2025-03-08T23:59:59.9999999Z",
    "2025-03-10T20:00:00-05:00",
    "2025-04-08",
]
NUMBERS = [
    None,
    "",
    "1",
    "1.0",
    " 2 ",
    "+7",
    "-0.5",
    "1.5e2",
    "1e999",
    "<5",
    "12,5",
    "3",
    "3",
]
VALUES_BY_COLUMN = {
    "resource_id": IDS * 2 + INVALID_IDS,
    "patient_id": IDS[:3] * 4 + IDS[14:] + INVALID_IDS + ["nobody"],
    "encounter_id": IDS[:4] + INVALID_IDS + [None] * 4,
    "resource_version_id": [None, "", "1", " 2", "9", "10", "010", "v3", "9" * 19],
    "active": [None, True, False],
    "class_code": ["IMP"] * 6 + [" IMP", "imp", "", None],
    "clinical_status": ["active", "active ", "Active", None],
    "code": ["c1", "c1", "c1 ", "C1", "c2", "c3", "", None],
    "code_system": ["s", "s", "", None],
    "value": NUMBERS,
    "value_unit": ["mg", "mg", None],
    "value_type": ["Quantity"] * 6 + ["Quantity\n", "String", None],
    **dict.fromkeys(
        ("full_name", "given_name", "birth_date", "phone"),
        [None, "", "Öl", "öl", "b", "c"],
    ),
    **dict.fromkeys(
        ("fhir_last_updated", "effective_datetime", "onset_datetime", "recorded_date"),
        TIMES,
    ),
    "period_start": TIMES[3:6] + TIMES[7:],
    "period_end": [None] + TIMES[7:],
}
SNAPSHOT_COLUMNS = (
    "resource_id",
    "patient_id",
    "period_start",
    "period_end",
    "status",
    "class_code",
    "type_code",
)
SNAPSHOT_COLUMNS += (
    "type_display",
    "resource_type",
    "resource_version_id",
    "fhir_last_updated",
)
SCHEMAS = INPUT_TABLE_SCHEMAS | {
    "encounter_snapshot": ", ".join(f"{name} string" for name in SNAPSHOT_COLUMNS)
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table as Parquet; those missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        columns = (column.split() for column in schema.split(","))
        arrow_schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def march_timestamp(day: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def stripped(row: dict) -> dict:
    return {
        name: value.strip() if isinstance(value, str) else value
        for name, value in row.items()
    }


class EdgeCaseTableGenerator(random.Random):
    def all(self) -> dict[str, list[dict]]:
        bronze_tables = {
            resource.bronze_table: self.bronze(resource) for resource in RESOURCES
        }
        endpoints = [
            {"slice_no": slice_no, "base_url": f"https://{slice_no % 4}.example/"}
            for slice_no in range(5)
        ]
        snapshot = {
            row["resource_id"]: row
            for row in map(stripped, self.bronze(ENCOUNTER)[:15])
            if row["resource_id"]
        }
        return bronze_tables | {
            "source_endpoints": endpoints,
            "api_responses": self.responses(["ge2025-03-13"], 4),
            "raw_pages": self.pages(),
            "patient_history": self.history(bronze_tables[PATIENT.bronze_table]),
            "encounter_snapshot": list(snapshot.values()),
            "ingestion_log": [
                {"line_no": 3 * i, "line": line}
                for i, line in enumerate(self.log_lines())
            ],
            "events": self.events(),
            "search_params": [
                {
                    "slice_no": 1,
                    "resource": resource,
                    "param_name": name,
                    "param_value": "a *~é&",
                }
                for resource, name in (
                    ("Patient", "_count"),
                    ("Patient", "é b"),
                    ("Patient", "Z"),
                    ("condition", "x"),
                )
            ],
            "window_responses": self.responses(
                ["ge2025-03-03&_lastUpdated=lt2025-03-04", "ge2025-03-17"], 6
            ),
        }

    def some(self, **choices: list) -> dict:
        """Sample a value for each field, omitting each field with 15% probability."""
        return {
            name: self.choice(values)
            for name, values in choices.items()
            if self.random() < 0.85
        }

    def damaged(self, value) -> str:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, None, 1])
        )
        return self.choice(
            [text] * 16 + [text[:-1], text[: len(text) // 2], text + "}", f"[{text}]"]
        )

    def concept(self):
        coding = self.some(system=TEXTS, code=TEXTS, display=TEXTS)
        return self.choice(
            [self.some(coding=[[coding], [coding, {}], [], ["x"], coding], text=TEXTS)]
            * 4
            + ["text", None]
        )

    def measurement(self) -> dict:
        values_by_field = {
            "valueQuantity": [
                self.some(value=[1, 72.0, -0.25, ">9", None, []], unit=TEXTS),
                None,
                "5",
            ],
            "valueString": TEXTS,
            "valueCodeableConcept": [self.concept()],
            "valueBoolean": [True, False, None],
            "valueInteger": [0, -3, None],
        }
        return {"code": self.concept()} | {
            name: self.choice(values_by_field[name])
            for name in self.sample(list(values_by_field), self.randrange(3))
        }

    def document(self, resource: str) -> dict:
        references = [{"reference": f"Patient/{self.choice(IDS)}"}] * 4 + [
            {"reference": "Patient/"},
            "Patient/1",
            None,
        ]
        link = self.some(type=["replaced-by"] * 4 + ["seealso"], other=references)
        range_bounds = [
            {"value": 1},
            {"value": 2.5},
            {"value": " 3"},
            {"value": "n/a"},
            4,
        ]
        return self.measurement() | self.some(
            resourceType=[resource] * 5 + ["Other"],
            id=VALUES_BY_COLUMN["resource_id"],
            meta=[
                self.some(
                    versionId=VALUES_BY_COLUMN["resource_version_id"], lastUpdated=TIMES
                )
            ]
            * 6
            + [[]],
            name=[
                [self.some(family=TEXTS, given=[["Al", ""], [" B "], [], "Al"])],
                [],
                ["Al"],
            ],
            address=[[self.some(city=TEXTS, state=TEXTS)], {}],
            active=[True, False, "true", None],
            status=[*TEXTS, {}],
            type=[[self.concept()], self.concept()],
            clinicalStatus=[self.concept()],
            subject=references,
            effectiveDateTime=TIMES,
            effectivePeriod=[{"start": "2024"}, "2024"],
            link=[[link], ["x", link, link], link],
            referenceRange=[[self.some(low=range_bounds, high=range_bounds)], []],
            component=[[], [self.measurement(), None, self.measurement()], "x"],
        )

    def bundle(self, resource: str, urls: list[str]) -> str:
        documents = (self.document(resource) for _ in range(self.randrange(9)))
        entries = [
            self.choice(
                [{"fullUrl": "u", "resource": doc}] * 4 + [doc, doc | {"resource": {}}]
            )
            for doc in documents
        ]
        links = [
            self.some(relation=["next", "next", "self"], url=urls)
            for _ in range(self.randrange(3))
        ]
        return self.damaged(
            self.some(link=[links], entry=[entries + entries[:1]] * 9 + [None])
        )

    def pages(self) -> list[dict]:
        urls = [
            "https://a.example/P?_count=2&_lastUpdated=ge2025%2D03",
            "https://a.example?_count=",
            "x",
            "",
        ]
        pages = [
            {
                "resource": resource,
                "run_id": f"run-{9 - run}",
                "slice_no": slice_no,
                "page_no": page_no,
                "api_url": self.choice(urls),
                "api_call_timestamp": march_timestamp(13 + run),
                "saved_timestamp": march_timestamp(13.9 + run + self.random() / 5),
                "format": self.choice(["json"] * 12 + ["xml", "text"]),
                "body": self.bundle(resource, urls),
            }
            for resource in (
                *(spec.name for spec in RESOURCES),
                "patient",
                "Other Kind",
            )
            for run in range(3)
            for slice_no in range(2)
            for page_no in self.sample(range(5), self.randrange(1, 5))
        ]
        return pages + pages[::7]

    def responses(self, date_filters: list[str], num_attempts: int) -> list[dict]:
        next_page_urls = [f"page-{page_no}" for page_no in range(9)]
        first_page_urls = [
            f"https://{n}.example/{resource.name}?_count=50&_lastUpdated={date_filter}"
            for n in range(4)
            for resource in RESOURCES
            for date_filter in date_filters
        ]
        return [
            {
                "request_url": url,
                "attempt": attempt,
                "responded_at": march_timestamp(16 + self.random() / 100),
                "http_status": self.choice([200] * 6 + [399, 400, None]),
                "content_type": self.choice([None, "application/json"] * 6 + ["a/XML"]),
                "body": self.choice(
                    [self.bundle("Patient", [*next_page_urls, url, "unrecorded"])] * 9
                    + [None]
                ),
            }
            for url in first_page_urls + next_page_urls
            for attempt in range(1, num_attempts + 1)
        ]

    def bronze(self, resource: Resource) -> list[dict]:
        rows = []
        for i in range(150):
            record = {
                name: self.choice(VALUES_BY_COLUMN.get(name, TEXTS))
                for name in resource.flat_columns
            }
            if resource != PATIENT and i % 2:
                record["resource_id"] = f"once-{i}"
            record |= {
                "resource_type": resource.name,
                "raw_json": self.damaged({"n": i} | self.document(resource.name)),
            }
            for day in self.choices(range(8, 13), k=self.choice([1, 1, 3])):
                timestamps = dict.fromkeys(
                    (
                        "extraction_timestamp",
                        "api_call_timestamp",
                        "saved_timestamp",
                        "load_timestamp",
                    ),
                    march_timestamp(day),
                )
                rows.append(
                    record
                    | timestamps
                    | {"api_url_or_params": "{}", "run_id": f"day-{day}"}
                )
        return rows

    def history(self, patients: list[dict]) -> list[dict]:
        versions = {}
        for row in map(stripped, self.sample(patients, 70)):
            hash_inputs = (
                (
                    str(row[name]).lower()
                    if isinstance(row[name], bool)
                    else row[name] or ""
                )
                for name in PATIENT.flat_columns
            )
            version_hash = self.choice(
                [hashlib.sha256("||".join(hash_inputs).encode()).hexdigest()] * 5 + [""]
            )
            effective_from = march_timestamp(self.choice([-300, -300, -200, 1, 7]))
            row |= {
                "resource_id": row["resource_id"] or "gone",
                "fhir_last_updated": self.choice([row["fhir_last_updated"], None]),
                "version_hash": version_hash,
                "effective_from": effective_from,
                "effective_to": self.choice(
                    [
                        None,
                        None,
                        march_timestamp(-200),
                        march_timestamp(1),
                        march_timestamp(7),
                    ]
                ),
                "is_current": self.random() < 0.4,
                "run_id": None,
            }
            versions[row["resource_id"], effective_from, version_hash] = row
        return list(versions.values())

    def log_lines(self) -> list[str]:
        counts = [0, 5, 48, "5", 2.5, None]
        records = (
            self.some(
                resource=[resource.name for resource in RESOURCES]
                + ["patient", 7, None],
                run_id=["r", "", 20250301],
                **dict.fromkeys(
                    self.sample(["raw_pages", "pages", "raw_entries", "entries"], 3),
                    counts,
                ),
                bronze=[self.some(rows=counts, columns=[["a"], [{}], "a"])] * 4
                + [[], 3],
                silver_scd2=[self.some(rows=counts)],
                api_call_timestamp=[*TIMES, 2025],
                saved_timestamp=TIMES,
            )
            for _ in range(120)
        )
        lines = [self.damaged(record).replace("\n", " ") for record in records]
        return lines + lines[:20] + ["", "\t", "null", "{}"]

    def events(self) -> list[dict]:
        timestamps = [
            None,
            *(march_timestamp(day) for day in (3, 3, 9.99999, 10, 17, 24, 31)),
        ]
        return [
            {"event_id": self.randrange(9)}
            | self.some(
                user_id=[1, 2, 3, None], ts=timestamps, event_type=["a", "A", "", None]
            )
            for _ in range(120)
        ]
