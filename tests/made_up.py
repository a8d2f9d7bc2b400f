"""Small synthetic test datasets. Malformed values are intentional."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_TABLES, RAW_LINES

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# One row per boundary case in the cleaning rules.
SAMPLE_EXPORT_CSV = f"""{HEADER}
100,A1,RED HEART,2,12/1/10 5:59,2.50,1,United Kingdom
100,A1,RED HEART,2,12/1/10 5:59,9.99,1,United Kingdom
100,POST,POSTAGE,1,12/1/10 5:59,18.00,1,United Kingdom
101,B2,SET OF 3 HEARTS,4,12/26/10 0:00,1.25,2,EIRE
102,C3,CHILDREN'S MUG,1,1/12/11 6:00,3.00,,France
102,C3,CHILDREN'S MUG,1,1/12/11 6:00,4.00,3,France
103,C3,,3,2/8/11 0:00,4.00,3,France
104,D4,"7"" CAFÉ GLASS, RED",6,6/30/11 12:00,0.00,4,Germany
105,A1,RED HEART,10,11/26/11 17:59,2.50,2,EIRE
106,A1,RED HEART,1,11/27/11 18:00,2.50,3,Germany
107,m,Manual,1,11/28/11 0:00,7.00,1,United Kingdom
C108,A1,RED HEART,-2,11/28/11 11:59,2.50,2,EIRE
C109,B2,SET OF 3 HEARTS,-4,11/29/11 23:59,1.25,2,EIRE
"""

EDGE_CASE_EXPORTS = {
    -3: SAMPLE_EXPORT_CSV,
    2: "",
    3: "\r\n\n",
    5: HEADER,
    7: f"\n\n{HEADER}\r\n\r\n1, A ,  two  spaces ,1,1/1/11 1:00,1,7.0, Côte \r\n{HEADER}\r\n2,B,a\rb,1,,1,7,x",
    9: 'Till,Country,CustomerID,UnitPrice,InvoiceDate,Quantity,"Description",StockCode,InvoiceNo\n'
    '4,"NA",N/A,NULL,NaN,,"",na,"""3"""\n4,\\N,+7,.5,soon,-2.000,"a,b",back\\slash,#4\n'
    "4,\\N,7,0.50000,1/2/11 3:04,2.,X,Y,#4\n",
    10: f"""{HEADER}
5,A,too few,1
5,A,too many,1,,1,7,x,x
5,A,word,two,,1,7,x
5,A,half,1.5,,1,7,x
5,A,exponent,1e3,,1,7,x
5,A,padded, 1,,1,7,x
5,A,comma,1,,"2,55",7,x
5,A,too fine,1,,0.0005,7,x
5,A,too dear,1,,1000000000,7,x
5,A,too big,1,,1,9223372036854775808,x
5,A,"unclosed,1,,1,7,x
5,A,"closed" early,1,,1,7,x
5,A,largest,-9223372036854775808,,999999999.999,{"0" * 50}7.{"0" * 50},x
5,A,"{'long ""remark"", ' * 2000}",1,,1,7,x
{" "}
""",
    11: "InvoiceNo,Description\n1,only two columns\n2\n",
    12: f"{HEADER},Description\n6,A,twice,1,,1,7,x,twice\n",
    13: f'"{HEADER}\n6,A,broken header,1,,1,7,x\n',
    14: f"ï»¿{HEADER}\n6,A,byte order mark,1,,1,7,x\n",
    100: SAMPLE_EXPORT_CSV,
}

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "pending",
        "2/30/11 9:00",
        "3/7/11 24:00",
        "2011-03-07 09:05",
        "3/7/11 9:05\n",
    ),
    *(
        "3/7/11 9:05",
        " 03/07/2011 09:05 ",
        "2011-03-07T09:05:00",
        "3/27/11 1:30",
        "10/30/11 1:30",
    ),
    *(
        "11/28/11 0:00",
        "2011-11-28 00:00:01",
        "12/26/10 13:00",
        "2/8/11 0:00",
        "11/26/11 23:59",
        "1/1/99 6:00",
    ),
]
EDGE_CASE_DESCRIPTIONS = [
    *(
        None,
        "",
        "SET OF 3",
        "Sets of BOXES",
        "red heart",
        "RED HEARTS",
        "Heart's'S",
        "GLASS glas",
        "s S's",
    ),
    *(
        "CAFÉ cafe",
        "łódka ŁÓDKAS",
        "木の盆 tray_2",
        "٣ ½ 3d",
        "BAKER’S 'apron' o'clock",
        "kite 🎁\xa0bus",
    ),
]


def line(row_id: int, **overrides) -> dict:
    """Build a default raw invoice line with its own invoice number, then apply ``overrides``."""
    defaults = {
        "row_id": row_id,
        "arrived_at": datetime(2011, 3, 7, 10),
        "invoice_no": str(row_id),
        "stock_code": "A1",
        "description": "RED HEART",
        "quantity": 1,
        "invoice_date": "3/7/11 9:05",
        "unit_price": Decimal("2.5"),
        "customer_id": 1,
        "country": "France",
    }
    return defaults | overrides


def create_df(
    spark: SparkSession, rows: list, schema: StructType | str = RAW_LINES
) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, extreme values and a skewed customer key."""
    rng = random.Random(7)
    history = _edge_case_lines(rng, rng.sample(range(-50, 5000), 900))
    feed = _edge_case_lines(rng, range(0, 600, 3)) + [
        row | {"row_id": 1 + 3 * n} for n, row in enumerate(history[:60])
    ]
    timestamps = [
        None,
        None,
        *(
            datetime(2011, 1, 1) + timedelta(hours=rng.randrange(9000))
            for _ in range(25)
        ),
    ]
    timestamps += [
        datetime(2011, 3, 7, 9, 5),
        datetime(2011, 3, 7, 9, 5, 0, 1),
        datetime(9999, 12, 31),
    ]
    vectors = [[float(rng.randrange(3)) for _ in range(64)] for _ in range(40)]
    vectors += [
        None,
        [],
        [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
        [None] + [1.0] * 63,
    ]
    return {
        "invoice_lines": history,
        "invoice_feed": feed + feed[::9],
        "export_files": [
            {
                "file_id": file_id,
                "file_name": "../same name.csv",
                "csv_bytes": text.encode("latin-1"),
            }
            for file_id, text in EDGE_CASE_EXPORTS.items()
        ],
        "promo_periods": [
            {
                "period_id": period_id,
                "calendar_name": rng.choice(["campaigns", "flash"]),
                "period_name": rng.choice(
                    ["Fair", "fair", "Days", "Week", "Night", "NoSpecial"]
                ),
                "starts_at": rng.choice(timestamps),
                "ends_at": rng.choice(timestamps),
            }
            for period_id in rng.sample(range(1, 200), 30)
        ]
        + [
            {
                "period_id": 0,
                "calendar_name": "void",
                "period_name": "x",
                "starts_at": timestamps[-1],
                "ends_at": timestamps[5],
            }
        ],
        "country_aliases": [
            {"raw_name": "eire", "country": "EIRE"},
            {"raw_name": "EIRE", "country": "Ireland"},
        ],
        "excluded_codes": [{"stock_code": code} for code in ("m", "m", "B2", "never")],
        "documents": [
            {
                "lang": rng.choice(["en", "EN", "", None]),
                "text": rng.choice(EDGE_CASE_DESCRIPTIONS),
            }
            for _ in range(80)
        ],
        "embeddings": [
            {
                "vec_id": 7 * n - 20,
                "embedding": rng.choice(vectors),
                "label": rng.choice([None, -1, 0, 2, 10]),
            }
            for n in range(150)
        ],
    }


def _edge_case_lines(rng: random.Random, row_ids) -> list[dict]:
    choice, rows = rng.choice, []
    dates = EDGE_CASE_DATES + [
        f"{choice(range(1, 13))}/{choice(range(1, 29))}/11 {choice(range(24))}:30"
        for _ in range(40)
    ]
    countries = ["United Kingdom"] * 5 + [
        None,
        "",
        "EIRE",
        "eire",
        "Ireland",
        "France",
        "Ålvenø",
        "Others",
        "Zed",
    ]
    for row_id in row_ids:
        row = line(
            row_id,
            arrived_at=datetime(2011, 3, 8, 12)
            + timedelta(microseconds=choice([0, 1]), days=choice([0, 0, 90, 300])),
            invoice_no=choice([None, "", "C1", *map(str, range(40))]),
            stock_code=choice(
                [
                    None,
                    "POST",
                    "POST ",
                    "m",
                    "M",
                    "007",
                    "7",
                    "A1",
                    "A1",
                    "A1",
                    "B2",
                    f"rare{row_id}",
                ]
            ),
            description=choice(EDGE_CASE_DESCRIPTIONS),
            quantity=choice(
                [None, 0, 1, 1, 1, 1, 2, 2, 3, 6, 12, 480, -1, -1, -3, -(2**63)]
            ),
            invoice_date=choice(dates),
            unit_price=choice(
                [
                    None,
                    *map(
                        Decimal,
                        ["0.001", "0.125", "1.25", "1.25", "2.5", "-4.85", "1209.334"],
                    ),
                ]
            ),
            customer_id=choice([None, None, -1, *[5] * 15, *range(10, 40)]),
            country=choice(countries),
        )
        if rows and rng.random() < 0.3:
            copied_columns = choice(
                [
                    ("invoice_no", "stock_code", "quantity"),
                    ("invoice_no", "customer_id", "country"),
                ]
            )
            source_row = choice(rows)
            row |= {
                name: source_row[name] for name in (*copied_columns, "invoice_date")
            }
        rows.append(row)
    return rows
