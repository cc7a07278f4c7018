"""Event profiles: which app log lines to read, how to de-duplicate, how to flatten.

A profile is a set of settings for one shared plan, not code of its own:

* markers: case-sensitive substring tests on the raw line (all of, any of,
  none of), run first because they are the cheapest filter;
* enveloped: the upload is the envelope's ``message`` (else the line itself);
* dedup: ``payload`` merges repeated upload texts, ``line`` repeated raw lines;
* null_as_absent and envelope_fields: the receive-time variant reads JSON nulls
  as missing keys and carries the envelope's ``receive_time``.

Markers select whole uploads, so profiles overlap: an iOS upload without
``auto_record_point`` belongs to both ``manual`` and ``auto_ios``.
De-duplication runs before the explode, so identical events inside one upload
all stay. The only shuffle is the de-duplication, which Spark pre-aggregates
map side, so a text repeated millions of times costs one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import marked_sql, parse_object, sql_string, unmarked_sql
from logweave.functions.text import contains_all, contains_any, contains_none
from logweave.operators.flatten import EVENT_SPEC, FieldSpec, flatten, flatten_top_level
from logweave.operators.staging import once


@dataclass(frozen=True)
class Profile:
    name: str
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    enveloped: bool = True
    dedup: str = "payload"  # 'payload' or 'line'
    null_as_absent: bool = False
    envelope_fields: tuple[str, ...] = field(default=())
    flat: bool = False


PROFILES: dict[str, Profile] = {
    "bare": Profile("bare", enveloped=False, dedup="line"),
    "flat": Profile("flat", all_of=("message",), dedup="line", flat=True),
    "manual": Profile("manual", all_of=("message", "event_log"), none_of=("auto_record_point",)),
    "manual_received": Profile(
        "manual_received",
        all_of=("message", "event_log"),
        none_of=("auto_record_point",),
        dedup="line",
        null_as_absent=True,
        envelope_fields=("receive_time",),
    ),
    "auto_android": Profile("auto_android", all_of=("message", "event_log", "auto_record_point")),
    "auto_ios": Profile("auto_ios", all_of=("message", "event_log"), any_of=("FFVCLOAD", "FFVCDISAPPEAR")),
}

DEFAULT_PROFILE = "manual"

# Top-level keys of the flat profile, if the caller names no others.
FLAT_SPEC = FieldSpec.parse("device_id,upload_id,app_version,channel,tag")


def profile_named(name: str | None) -> Profile:
    """The profile with this exact name; any other name means the manual profile."""
    return PROFILES.get(name or "", PROFILES[DEFAULT_PROFILE])


def default_spec(profile: Profile) -> FieldSpec:
    """The field list of a profile where the caller gives none."""
    return FLAT_SPEC if profile.flat else EVENT_SPEC


def visible_column(profile: Profile, spec: FieldSpec) -> str:
    """The column that must hold a visible character in every loaded row: the device id, else the first one.

    For the flat profile it is the first one in any case.
    """
    return "device_id" if "device_id" in spec.names and not profile.flat else spec.names[0]


def marker_test(profile: Profile, line: str = "line"):
    return (
        contains_all(line, profile.all_of)
        & contains_any(line, profile.any_of)
        & contains_none(line, profile.none_of)
    )


def select_payloads(
    lines: DataFrame, profile: Profile, group: list[str] | None = None, dedup: bool = True
) -> DataFrame:
    """Lines to de-duplicated payload texts for ``profile``.

    ``lines`` has a ``line`` column; ``group`` columns (such as the run date)
    are kept and de-duplication happens within each group. Returns ``group``
    columns, ``payload`` and the profile's envelope fields. ``dedup=False``
    keeps every line (a record delivered twice counts twice).
    """
    group = list(group or [])
    df = lines.where(marker_test(profile)) if (profile.all_of or profile.any_of or profile.none_of) else lines
    if dedup and profile.dedup == "line":
        df = df.select(*group, "line").distinct()
    if not profile.enveloped:
        return df.select(*group, F.col("line").alias("payload"))
    # Only an upload that stands in the envelope as an object, not as text, needs its numbers marked.
    line = once(df, group, F.expr(f"""CASE WHEN contains(line, '"message":"') THEN line ELSE {marked_sql("line")} END"""), "_line")
    env = once(line, group, parse_object("`_line`"), "_env")
    payload = F.expr(unmarked_sql("_env['message']"))
    extra = [F.expr(unmarked_sql(f"_env[{sql_string(k)}]")).alias(k) for k in profile.envelope_fields]
    out = env.where(payload.isNotNull()).select(*group, payload.alias("payload"), *extra)
    if dedup and profile.dedup == "payload":
        out = out.select(*group, "payload").distinct()
    return out


def flatten_events(
    lines: DataFrame,
    profile: Profile | str = DEFAULT_PROFILE,
    spec: FieldSpec | None = None,
    group: list[str] | None = None,
    dedup: bool = True,
) -> DataFrame:
    """Flatten app log lines with a profile into one row per logged event.

    ``lines`` needs a ``line`` column. ``spec`` is the caller's field list, by
    default that of the profile. The flat profile gives one row per upload and
    takes top-level keys only; the receive-time profile appends ``receive_time``.
    ``group`` columns are kept and bound de-duplication; ``dedup=False``
    skips it.
    """
    prof = profile_named(profile) if isinstance(profile, str) else profile
    spec = spec or default_spec(prof)
    group = list(group or [])
    if prof.flat and any(item.kind != "top" for item in spec.items):
        raise ValueError(f"the {prof.name} profile takes top-level keys only, not {spec}")
    payloads = select_payloads(lines, prof, group, dedup)
    if prof.flat:
        return flatten_top_level(payloads, spec.names, keep=group)
    overrides = {}
    received = []
    for k in prof.envelope_fields:
        carried = F.coalesce(F.col(k), F.lit("-"))
        if k in spec.names:
            overrides[k] = carried
        else:
            received.append(k)
    out = flatten(
        payloads,
        spec,
        keep=group + received,
        null_as_absent=prof.null_as_absent,
        overrides=overrides,
    )
    if received:
        out = out.select(
            *group, *spec.names, *[F.coalesce(F.col(k), F.lit("-")).alias(k) for k in received]
        )
    return out
