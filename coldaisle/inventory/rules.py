"""Set-based validation and merge rules that give the same result as applying a batch's row messages sequentially.

Message order matters in only two ways, and both reduce to a minimum over ``position``:

* Rows are never deleted, so a parent exists from the first applied message with its key onward.
* A unique value belongs permanently to the first key that holds it, so only the first valid claim matters.

Each message is therefore validated by joining it to those minimums, and parent entities are validated first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from coldaisle.functions.text import blank_to_null, composite_key, literal, stable_uuid
from coldaisle.inventory.cells import parse_cells
from coldaisle.inventory.entities import ENTITIES, RACKS, RACK_LOOKUP_KEY, Entity
from coldaisle.operators.dedupe import filter_to_batch_keys
from coldaisle.operators.relational import (
    aggregate,
    extend,
    join_aggregate,
    union_by_name,
)

UPLOAD_SOURCE = "customer-csv"

_NEW_RACK_ID = stable_uuid(composite_key(*RACKS.key))

EntityLookup = Callable[[Entity], DataFrame]


def judge(
    entity: Entity,
    messages: DataFrame,
    get_known_rows: EntityLookup,
    get_existing_claims: Callable[[Entity, DataFrame], DataFrame],
) -> DataFrame:
    """Validate each delivery as of its position, adding typed cells and an ``error`` that is null if it is valid.

    ``get_known_rows`` returns an entity's stored rows, which have a null position, together with its applied messages.
    ``get_existing_claims`` returns the ``claims`` made on the given unique values before this batch. Stored tables are
    filtered to the keys the messages reference before aggregation, so a small batch does not shuffle them.
    """
    df = parse_cells(messages, entity.cells)
    if entity.parents:
        df = _validate_parent(entity, df, get_known_rows, messages)
    if entity.is_racked:
        df = _resolve_rack(
            df,
            filter_to_batch_keys(
                _extract_text_cells(entity, messages, RACK_LOOKUP_KEY),
                get_known_rows(RACKS),
                RACK_LOOKUP_KEY,
            ),
        )
    if entity.unique:
        batch_claims = _extract_text_cells(entity, messages, entity.unique).selectExpr(
            f"{composite_key(*entity.unique)} AS claim"
        )
        df = _validate_unique_values(
            entity, df, get_existing_claims(entity, batch_claims)
        )
    return df


def deduplicate_deliveries(validated: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Keep each message's first valid delivery or, if none is valid, its first delivery with the raw cells.

    If ``may_repeat`` is false, each message is assumed to have a single delivery and the shuffle is skipped.
    """
    passthrough_columns = (
        name for name in validated.columns if name not in ("message_id", "data")
    )
    columns = [*passthrough_columns, "IF(error IS NULL, NULL, data) AS data"]
    if not may_repeat:
        return validated.selectExpr(
            "message_id",
            *columns,
            "position AS first_position",
            "position AS last_position",
        )
    return aggregate(
        validated,
        ["message_id"],
        f"min_by(struct({', '.join(columns)}), struct(error IS NOT NULL, position)) AS delivery",
        "min(position) AS first_position",
        "max(position) AS last_position",
    ).selectExpr("message_id", "delivery.*", "first_position", "last_position")


def claims(entity: Entity, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each row's unique value (``claim``) and key (``holder``). Null is treated as a regular value."""
    return df.selectExpr(
        *extra_columns,
        f"{composite_key(*entity.unique)} AS claim",
        f"{composite_key(*entity.key)} AS holder",
    )


def compute_net_changes(entity: Entity, applied: DataFrame) -> DataFrame:
    """Aggregate applied messages per key into the first (``opening``) and last (``closing``) values and a count."""
    return aggregate(
        applied,
        entity.key,
        f"min_by(struct({', '.join(['received_at', *entity.fixed])}), position) AS opening",
        f"max_by(struct({', '.join(['received_at', *_get_overwritten_columns(entity)])}), position) AS closing",
        "count(*) AS messages",
    )


def build_merge_assignments(entity: Entity, target_df: DataFrame) -> dict[str, str]:
    """Build the assignments that upsert a key's net changes, aliased as ``new``. Unlisted columns keep their values."""
    on_insert = {
        **{
            name: "array()"
            for name, dtype in target_df.dtypes
            if dtype.startswith("array")
        },
        **{name: f"new.opening.{name}" for name in entity.fixed},
        **({"rack_id": _NEW_RACK_ID} if entity is RACKS else {}),
        "attributes": "'{}'",
        "created_at": "new.opening.received_at",
    }
    return {
        **{
            name: f"IF(applied IS NULL, {expr}, {name})"
            for name, expr in on_insert.items()
        },
        **{name: f"new.closing.{name}" for name in _get_overwritten_columns(entity)},
        "updated_at": "new.closing.received_at",
        "last_seen_at": "new.closing.received_at",
        "source_key": literal(UPLOAD_SOURCE),
        "is_simulated": "false",
        "applied": "coalesce(applied, 0) + new.messages",
    }


def _get_overwritten_columns(entity: Entity) -> list[str]:
    """Return the columns that every applied message overwrites, even when the new value is null."""
    columns = [
        cell.name
        for cell in entity.stored_cells
        if cell.name not in (*entity.key, *entity.fixed)
    ]
    return [*columns, "rack_id"] if entity.is_racked else columns


def _reject_if(condition: str, reason: str) -> str:
    return f"coalesce(error, IF({condition}, {literal(reason)}, NULL))"


# A key's earliest position, wrapped in a struct so that stored keys (null position) sort before all messages.
_FIRST_SEEN_EXPR = "min(struct(position AS position)) AS since"


def _existed_before(first_seen_column: str) -> str:
    return f"({first_seen_column} < struct(position AS position)) IS TRUE"


def _extract_text_cells(
    entity: Entity, messages: DataFrame, cell_names: Sequence[str]
) -> DataFrame:
    """Extract the given text cells as ``parse_cells`` would, without the cost of validating whole rows."""
    defaults = {cell.name: literal(cell.default) for cell in entity.cells}
    value_exprs = {name: blank_to_null(f"data[{literal(name)}]") for name in cell_names}
    return messages.selectExpr(
        *(
            f"coalesce({expr}, {defaults[name]}) AS {name}"
            for name, expr in value_exprs.items()
        )
    )


def _validate_parent(
    entity: Entity, df: DataFrame, get_known_rows: EntityLookup, messages: DataFrame
) -> DataFrame:
    parents = [ENTITIES[name] for name in entity.parents]
    if len(parents) == 1:
        join_keys, parent_rows = list(parents[0].key), get_known_rows(parents[0])
    else:
        join_keys = ["parent_type", "parent_key"]
        parent_rows = union_by_name(
            *(
                get_known_rows(parent).selectExpr(
                    f"'{parent.name.removesuffix('s')}' AS parent_type",
                    f"{parent.key[0]} AS parent_key",
                    "position",
                )
                for parent in parents
            )
        )
    df = join_aggregate(
        df,
        aggregate(
            filter_to_batch_keys(
                _extract_text_cells(entity, messages, join_keys), parent_rows, join_keys
            ),
            join_keys,
            _FIRST_SEEN_EXPR,
        ),
        join_keys,
    )
    if entity.parent_is_optional:
        column_updates = {
            name: f"IF({_existed_before('since')}, {name}, NULL)" for name in join_keys
        }
    else:
        column_updates = {
            "error": _reject_if(
                f"NOT {_existed_before('since')}", f"{join_keys[-1]} is unknown"
            )
        }
    return extend(df, **column_updates).drop("since")


def _resolve_rack(df: DataFrame, racks: DataFrame) -> DataFrame:
    """Look up ``rack_id``. Rack keys are unique only within a rack row, so a lookup is ambiguous once two racks match."""
    distinct_racks = aggregate(
        racks,
        RACKS.key,
        _FIRST_SEEN_EXPR,
        f"coalesce(max(rack_id), {_NEW_RACK_ID}) AS rack_id",
    )
    ranked_racks = extend(
        distinct_racks,
        nth=f"row_number() OVER (PARTITION BY {', '.join(RACK_LOOKUP_KEY)} ORDER BY since)",
    )
    rack_lookup = aggregate(
        ranked_racks.where("nth <= 2"),
        RACK_LOOKUP_KEY,
        "min_by(rack_id, nth) AS rack_id",
        "min(since) AS first_since",
        "max(since) FILTER (WHERE nth = 2) AS second_since",
    )
    return extend(
        join_aggregate(df, rack_lookup, list(RACK_LOOKUP_KEY)),
        rack_id=f"IF({_existed_before('first_since')}, rack_id, NULL)",
        error=_reject_if(
            _existed_before("second_since"),
            "several racks of the site have this rack_key",
        ),
    ).drop("first_since", "second_since")


def _validate_unique_values(
    entity: Entity, df: DataFrame, existing_claims: DataFrame
) -> DataFrame:
    df = claims(entity, df, "*")
    all_claims = union_by_name(
        existing_claims,
        df.where("error IS NULL").selectExpr("claim", "holder", "position"),
    )
    min_holder, max_holder = (
        f"{agg_func}(holder) FILTER (WHERE position IS NULL)"
        for agg_func in ("min", "max")
    )
    # If several keys share a value in the initial inventory, none of them owns it and all claims to it are rejected.
    owner_expr = f"CASE WHEN {min_holder} IS NULL THEN min_by(holder, position) WHEN {min_holder} = {max_holder} THEN {min_holder} END"
    with_owners = join_aggregate(
        df, aggregate(all_claims, ["claim"], f"{owner_expr} AS rightful"), "claim"
    )
    reason = f"{entity.unique[-1]} belongs to another row of {entity.name}"
    return extend(
        with_owners, error=_reject_if("NOT holder <=> rightful", reason)
    ).drop("claim", "holder", "rightful")
