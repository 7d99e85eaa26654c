"""Resource type definitions and the field extractors that flatten each document into a row.

To load another resource type, define a `Resource` and pass it to the jobs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit

from chartlake.functions import clinical
from chartlake.functions.documents import FieldExtractors, JsonNode
from chartlake.functions.text import reference_id


@dataclass(frozen=True)
class Resource:
    """A resource type. Its resource-specific columns are strings unless overridden in `types`.

    `name` identifies the resource in storage. It is also used in endpoint requests unless `search_path` is set.
    """

    name: str
    own_fields: FieldExtractors = field(compare=False, repr=False)
    types: Mapping[str, str] = field(default_factory=dict, compare=False, repr=False)
    search_path: str | None = None

    @classmethod
    def from_settings(
        cls, name: str, columns: Mapping[str, str], search_path: str | None = None
    ) -> "Resource":
        """Create a resource from a mapping of string columns to JSON paths such as `identifier[0].value`."""
        extractors = {
            column: lambda doc, path=path: doc.text(path)
            for column, path in columns.items()
        }
        return cls(name, extractors, search_path=search_path)

    @property
    def fields(self) -> FieldExtractors:
        """The extractor for each flattened column, in column order."""
        return {
            "resource_id": document_id,
            "resource_type": lambda doc: lit(self.name),
            **VERSION_FIELDS,
            **self.own_fields,
        }

    @property
    def flat_columns(self) -> tuple[str, ...]:
        return tuple(self.fields)

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name.lower()}"

    @property
    def current_table(self) -> str:
        return f"silver_{self.name.lower()}"

    @property
    def history_table(self) -> str:
        return f"silver_{self.name.lower()}_scd2"


def document_id(doc: JsonNode) -> Column:
    """Extract the document id, accepting numeric ids so that those records are still loaded."""
    return doc.text_or_number("id")


IDENTITY_FIELDS: FieldExtractors = {
    "document_type": lambda doc: doc.text("resourceType"),
    "resource_id": document_id,
}
VERSION_FIELDS: FieldExtractors = {
    "resource_version_id": lambda doc: doc.text_or_number("meta.versionId"),
    "fhir_last_updated": lambda doc: doc.text("meta.lastUpdated"),
}
_CODE_FIELDS: FieldExtractors = {
    "code_system": lambda doc: clinical.concept_system(doc.at("code")),
    "code": lambda doc: clinical.concept_code(doc.at("code")),
    "code_display": lambda doc: clinical.concept_display(doc.at("code")),
}
_PATIENT_LINK_FIELDS: FieldExtractors = {
    "patient_id": lambda doc: reference_id(doc.text("subject.reference")),
    "patient_reference": lambda doc: doc.text("subject.reference"),
}
_ENCOUNTER_LINK_FIELDS: FieldExtractors = {
    "encounter_id": lambda doc: reference_id(doc.text("encounter.reference")),
    "encounter_reference": lambda doc: doc.text("encounter.reference"),
}

PATIENT = Resource(
    "Patient",
    {
        "active": lambda doc: doc.boolean("active"),
        "gender": lambda doc: doc.text("gender"),
        "birth_date": lambda doc: doc.text("birthDate"),
        "family_name": lambda doc: doc.text("name[0].family"),
        "given_name": lambda doc: clinical.given_names(doc.at("name[0]")),
        "full_name": lambda doc: clinical.full_name(doc.at("name[0]")),
        "phone": lambda doc: doc.text("telecom[0].value"),
        "city": lambda doc: doc.text("address[0].city"),
        "state": lambda doc: doc.text("address[0].state"),
        "country": lambda doc: doc.text("address[0].country"),
        "postal_code": lambda doc: doc.text("address[0].postalCode"),
    },
    types={"active": "boolean"},
)

ENCOUNTER = Resource(
    "Encounter",
    {
        "status": lambda doc: doc.text("status"),
        "class_code": lambda doc: doc.text("class.code"),
        "type_system": lambda doc: clinical.concept_system(doc.at("type[0]")),
        "type_code": lambda doc: clinical.concept_code(doc.at("type[0]")),
        "type_display": lambda doc: clinical.concept_display(doc.at("type[0]")),
        **_PATIENT_LINK_FIELDS,
        "period_start": lambda doc: doc.text("period.start"),
        "period_end": lambda doc: doc.text("period.end"),
    },
)

OBSERVATION = Resource(
    "Observation",
    {
        "status": lambda doc: doc.text("status"),
        **_CODE_FIELDS,
        **_PATIENT_LINK_FIELDS,
        **_ENCOUNTER_LINK_FIELDS,
        "effective_datetime": lambda doc: clinical.event_time(doc, "effective"),
        "value": clinical.value_text,
        "value_unit": clinical.value_unit,
        "value_type": clinical.value_type,
    },
)

CONDITION = Resource(
    "Condition",
    {
        "clinical_status": lambda doc: clinical.concept_code(doc.at("clinicalStatus")),
        "verification_status": lambda doc: clinical.concept_code(
            doc.at("verificationStatus")
        ),
        **_CODE_FIELDS,
        **_PATIENT_LINK_FIELDS,
        **_ENCOUNTER_LINK_FIELDS,
        "onset_datetime": lambda doc: clinical.event_time(doc, "onset"),
        "recorded_date": lambda doc: doc.text("recordedDate"),
    },
)

# Listed in load order: each resource comes before the resources that reference it.
RESOURCES = (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)
