"""Synthetic dirty data over a few zones, for comparing queries with their reference SQL.

Every edge case that the table schemas allow occurs frequently: nulls in every nullable column,
zones mapped to multiple cities, IDs duplicated across days, dates on window and period boundaries,
conflicting sheets, and ties.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from tests.builders import make_city_settings, make_leaf_node, split
from zoneplan.operators.feature_catalog import FEATURE_NAMES

ZONE_TO_CITY = {
    **{f"A{n}": "Alder" for n in range(1, 6)},
    **{f"B{n}": "Béla" for n in range(1, 4)},
    "C1": "Cedar",
    "D1": "Dunmore",
    "E1": "Elm",
}
REGIONS = ("North", "South", "East", "Old Town")

_ORDER_TIMESTAMP_COLUMNS = """
    submitted_at oa_received_at prep_for target_ready_at ra_acknowledged_at ra_confirmed_at
    delivered_at
""".split()
_ORDER_METRIC_COLUMNS = """
    asap_order_duration asap_estimated_order_duration erat wait_at_customer temperature
""".split()
_HOURLY_METRIC_COLUMNS = """
    orders_delivered orders_asap ret_mins_sum ret_mins_cnt aod_mins_sum aod_mins_cnt cnt_erat
    riders_available_in_hour rider_hours_on_orders_dhw_sum rider_hours_worked
    total_order_time_physical_zone_hours total_time_physical_zone_hours
    v_hat_raw_0day r_star_raw_0day
""".split()


class _MessyDataGenerator(Random):
    def mostly(self, default, *alternatives, rate: float = 0.08):
        """Return null or one of ``alternatives`` with probability ``rate``, else ``default``."""
        return self.choice([*alternatives, None]) if self.random() < rate else default

    def moment(self, start_date: str, end_date: str) -> datetime:
        start = date.fromisoformat(start_date)
        day = start + timedelta(
            self.randint(0, (date.fromisoformat(end_date) - start).days)
        )
        hour = self.choice([0, 2, 6, 7, 12, 12, 13, 19, 19, 20, 23])
        return datetime.combine(day, time(hour, self.randrange(60), self.randrange(60)))

    def spelling(self, name: str) -> str | None:
        return self.mostly(name, name.upper(), name.lower(), f" {name} ", "Alder")

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _MessyDataGenerator(seed)
    roster = [
        _generate_roster_row(rng, row_id) for row_id in rng.sample(range(1000), 400)
    ]
    return {
        "orders_fact": rng.with_repeats([_generate_order(rng, n) for n in range(5000)]),
        "zone_hourly": rng.with_repeats(_generate_zone_hours(rng)),
        "rider_contracts": [_generate_contract(rng, n) for n in range(1500)],
        "shift_history": rng.with_repeats(
            [_generate_shift(rng, roster) for _ in range(900)]
        ),
        "roster": roster,
        "zone_regions": rng.with_repeats(_generate_zone_sheet(rng)),
        "market_zones": [
            (
                zone,
                ZONE_TO_CITY[zone].upper(),
                rng.choice(["inner", "outer"]),
                rng.randint(1, 3),
            )
            for zone in ["A1", "A2", "A3", "A4", "B1", "B2", "B3", "C1"]
        ]
        + [("A9", "ALDER", "idle", 0), ("F1", "FIR", "inner", 1)],
        "zone_clusters": [
            ("A1", "Quay"),
            ("A2", "Quay"),
            ("A3", "Hill"),
            ("B3", "Hill"),
        ],
        "city_settings": [
            make_city_settings("Alder", "equations_by_zone", "lunch_ban"),
            make_city_settings("Béla", "is_small", "sunday_first", "lunch_ban"),
            make_city_settings("Cedar", "no_targets"),
            make_city_settings("Elm", "is_small", "lunch_ban"),
        ],
        "equations": [
            (1, "Quay", "UR = 0.21 + 0.009 * AOD"),
            (2, "Quay, Hill", " UR=.3+-8.2e-03*AOD\t"),
            (3, "A2", "UR = 0.2 - 0.01 * AOD"),
            (4, "Béla", "#REF!"),
            (5, "Béla", "UR = 0.19 + 0.011 * AOD"),
            (6, "Dunmore", "a + b = 1. + 2E-2 *"),
            (7, "Elm", None),
            (8, None, "UR = 1 + 1 * AOD"),
            (9, "", "UR = 1 + 1 * AOD"),
            (10, "Cedar, Elm", "UR = 1e+0 + 1 * AOD"),
        ],
        "ret_model": [
            (0, [make_leaf_node(9.0)]),
            *((n, _generate_tree(rng)) for n in range(1, 12)),
        ],
    }


def _generate_order(rng: _MessyDataGenerator, row_index: int) -> dict:
    zone = rng.choice([*ZONE_TO_CITY, "A1", "A1", "A1", "A1"])
    date_ranges = [("2023-07-28", "2024-09-02")] * 4 + [("2024-08-30", "2024-09-17")]
    created_at = rng.moment(*rng.choice(date_ranges))
    if rng.random() < 0.1:
        created_at = created_at.replace(day=1)
    timestamps = {
        f"local_time_{name}": rng.mostly(
            created_at + timedelta(seconds=rng.randint(-200, 2500))
        )
        for name in _ORDER_TIMESTAMP_COLUMNS
    }
    return {
        "id": rng.randrange(1500),
        "loaded_at": created_at.replace(microsecond=row_index)
        + timedelta(rng.choice([0] * 9 + [45])),
        "zone_code": rng.mostly(zone, rate=0.03),
        "city_name": rng.spelling(ZONE_TO_CITY[zone]),
        "cluster_name": rng.mostly("inner", "OUTSKIRTS"),
        "status": rng.mostly("DELIVERED", "delivered", "CANCELLED"),
        "order_type": rng.mostly("STANDARD", "REDELIVERY", "SCHEDULED"),
        "fulfillment_type": rng.mostly("OWN", "PICKUP"),
        "order_fulfillment": rng.mostly("OWN_RIDER", "CUSTOMER"),
        "order_date": created_at.date() + timedelta(rng.choice([0] * 8 + [-1, 1])),
        "local_time_created_at": created_at
        + timedelta(rng.choice([0] * 30 + [-40, 70])),
        "lateness": rng.mostly(rng.choice([-3.0, 4.9, 5.0, 10.0, 31.0])),
        **timestamps,
        **{
            name: rng.mostly(rng.uniform(0, 60), 0.0, 1440.0)
            for name in _ORDER_METRIC_COLUMNS
        },
    }


def _generate_zone_hours(rng: _MessyDataGenerator) -> list[dict]:
    date_ranges = [
        ("2023-08-29", "2024-09-02"),
        ("2024-05-20", "2024-09-02"),
        ("2024-07-11", "2024-07-25"),
    ]
    countries = ("Karvessa", "KARVESSA", " Karvessa", "Quorland", "Drovenia")
    rows = {}
    for _ in range(4500):
        zone_id, zone = rng.choice(list(enumerate(ZONE_TO_CITY)))
        zone_id += rng.choice([0] * 15 + [1, 100])
        start = rng.moment(*rng.choice(date_ranges)).replace(minute=0, second=0)
        rows[zone_id, start] = {
            "zone_id": zone_id,
            "zone_code": zone,
            "city_name": rng.spelling(ZONE_TO_CITY[zone]) or ZONE_TO_CITY[zone],
            "country_name": rng.mostly(*countries),
            "cluster_name": rng.mostly("inner", "outer", ""),
            "start_of_period_local": start,
            "is_within_zone_hours": rng.mostly(True, False),
            **{
                name: rng.mostly(rng.uniform(1, 40), 0.0, rate=0.15)
                for name in _HOURLY_METRIC_COLUMNS
            },
        }
    return list(rows.values())


def _generate_contract(rng: _MessyDataGenerator, contract_id: int) -> dict:
    zone = rng.choice(list(ZONE_TO_CITY))
    return {
        "contract_id": contract_id,
        "rider_id": rng.mostly(rng.randrange(60)),
        "zone_code": rng.mostly(zone),
        "city_name": rng.spelling(ZONE_TO_CITY[zone]),
        "starts_at_local": rng.moment("2024-08-30", "2024-09-17"),
        "is_cancelled": rng.mostly(False, True),
        "rider_ops_code": rng.mostly(
            rng.choice(["FLEET_A", "FLEET_B"]), "fleet_a", "DIRECT"
        ),
        "contract_duration_mins": rng.mostly(60.0, 0.0),
        "contract_duration_worked_mins": rng.mostly(rng.uniform(10, 70), 0.0),
    }


def _generate_shift(rng: _MessyDataGenerator, roster: list[dict]) -> dict:
    rider = rng.choice(roster)
    market_zones = [
        zone for zone in ZONE_TO_CITY if ZONE_TO_CITY[zone].upper() == rider["market"]
    ]
    zone = rng.choice([*market_zones, rng.choice(list(ZONE_TO_CITY))])
    return {
        "slot_id": rng.randrange(400),
        "rider_id": rng.mostly(rider["rider_id"], 5000),
        "zone_code": rng.mostly(zone, "virtual_zone", rate=0.2),
        "city_name": rng.spelling(ZONE_TO_CITY[zone]),
        "starts_at_local": rng.mostly(
            rng.moment("2024-09-08", "2024-09-14").replace(microsecond=7)
        ),
        "hod": rng.mostly(rng.randrange(24), rate=0.2),
        "dow_num": rng.mostly(rng.randint(1, 7)),
    }


def _generate_roster_row(rng: _MessyDataGenerator, row_id: int) -> dict:
    def generate_preference() -> str | None:
        template = rng.choice(
            ["{}", "  {} 1", "{}\tside", "\u00a0{}\u2003zone", "{}\nor so"]
        )
        return rng.mostly(
            template.format(rng.choice(REGIONS)), "", " ", "North,", "any", rate=0.2
        )

    # Duplicate roster rows add seats: Béla gets more seats than riders, and Alder fewer.
    market = rng.choice(["ALDER"] * 5 + ["BÉLA"] * 3 + ["CEDAR", "DUNMORE", "FIR"])
    rider_id = rng.randint(1, 150) if market == "BÉLA" else 1000 - row_id
    return {
        "row_id": row_id,
        "market": market,
        "rider_id": rng.mostly(rider_id, 0, -4),
        "agency": rng.mostly(
            rng.choice(["FLEET_A", "FLEET_B"]), "FLEET_A ", "DIRECT", ""
        ),
        "first_pref": generate_preference(),
        "second_pref": generate_preference(),
        "notes": "".join(rng.choices('ab ,"\\\n\r\t#配', k=rng.randrange(8))),
    }


def _generate_zone_sheet(rng: _MessyDataGenerator) -> list[dict]:
    return [
        {
            "market": ZONE_TO_CITY[zone].upper(),
            "zone_name": f'{zone}, "the" zone',
            "region_name": rng.mostly(rng.choice(REGIONS), rate=0.15),
            "zone_code": rng.mostly(zone),
        }
        for zone in [*ZONE_TO_CITY, "A1", "A5", "B2"]
    ]


def _generate_tree(rng: _MessyDataGenerator) -> list[dict]:
    def make_split_node(yes_node: int, no_node: int, *other_nodes: int) -> dict:
        missing_node = rng.choice([yes_node, no_node, *other_nodes])
        return split(
            rng.choice(FEATURE_NAMES),
            rng.uniform(0, 40),
            yes_node,
            no_node,
            missing_node,
        )

    return [
        make_split_node(1, 2, 5),
        make_split_node(3, 4, 5),
        *(make_leaf_node(rng.uniform(-3, 3)) for _ in range(4)),
    ]
