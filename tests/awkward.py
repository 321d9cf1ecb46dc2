"""Synthetic raw rows with malformed values and few distinct ids, to force duplicates and ties."""

import random

SOURCE_FOLDERS = (
    "/landing/Region 1/",
    "/landing/Region%204/",
    "Region4/",
    "/landing/Region 40/",
    "",
)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(common_values: list, *edge_cases):
        return rng.choice([None, *edge_cases] if rng.random() < 0.06 else common_values)

    def generate_rows(count: int, make_row) -> list[dict]:
        rows = [
            make_row()
            | {
                "day": rng.choice([0, 7, 30, 31, 37, 90]),
                "file": f"{rng.choice(SOURCE_FOLDERS)}file_{rng.randrange(2)}",
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    customer_ids = [f"C{n}" for n in range(25)]
    order_ids = [f"O{n}" for n in range(150)]
    product_ids = [f"P{n}" for n in range(30)]
    vendor_ids = [f"V{n}" for n in range(6)]
    amounts = "0 0 0.01 1.005 2.675 10 33.33 $1,250.50 0.125 99999999.99".split()
    edge_case_amounts = ("-5", "(12.00)", "1.5E3", "€18,90", "n/a", "4.20.1", "", "?")
    return {
        "customers": generate_rows(
            60,
            lambda: {
                "customer_id": pick([*customer_ids, *[None] * 10], "c1", " C2"),
                "cust_id": pick(customer_ids),
                "customer_name": pick(
                    ["Ada Quill", "ada quill ", "Émile Ox", "", None], 'Q "R" \\'
                ),
                "full_name": pick(["Zed Moss", "Bo \U0001f33f", "Bo \uff41"]),
                "customer_email": pick(
                    [None, None, "none", *[f"a{n}@example.test" for n in range(9)]]
                ),
                "segment": pick(
                    ["Consumer", " cons ", "COSUMER", "corp", "HO"], "consumer", "HO\t"
                ),
                "city": pick(["Ashby", "Brill", "Corve", ""]),
                "state": pick(["Marl", "Nore"]),
                "region": pick(["East", "w", " S", "North"], "E", "west", "East\xa0"),
            },
        ),
        "orders": generate_rows(
            200,
            lambda: {
                "order_id": pick(order_ids, " O1"),
                "customer_id": pick(customer_ids + ["C0"] * 12, "stranger"),
                "vendor_id": pick(vendor_ids, "V9", " V1"),
                "ship_mode": pick(["1st", " 2nd Class", "Std", "Same Day"], "std"),
                "order_status": pick(["DELIVERED", " canceled "], "lost"),
                "order_purchase_date": pick(
                    [
                        "2017-12-31 23:59",
                        "01/01/2018 00:00",
                        "2018-03-11T02:30:00",
                        "02/29/2016",
                    ],
                    "02/30/2018",
                    "3/4/2018",
                    "2018-03-04 10:30:00",
                    " 2018-03-04",
                ),
            },
        ),
        "transactions": generate_rows(
            500,
            lambda: {
                "order_id": pick(order_ids + ["O0"] * 60, "stray"),
                "product_id": pick(product_ids + ["P0"] * 12, "p1"),
                "sales": pick(amounts, *edge_case_amounts),
                "quantity": pick(
                    ["1", "+2", " 3 ", "010", "2147483647"], "0", "2.5", "2147483648"
                ),
                "discount": pick(
                    ["0", "12.5%", ".25", "1e-1", "100%", "20 %"], "20", "-0.1", "NaN"
                ),
                "profit": pick(
                    [None, "-0.005", "1.115", "-40", "$3"], "1d", "Infinity"
                ),
            },
        ),
        "returns": generate_rows(
            90,
            lambda: {
                "order_id": pick([*order_ids, *[None] * 50, *["O0"] * 5]),
                "orderid": pick(order_ids),
                "return_reason": pick(
                    ["Broken", "broken", " Late, again", "", None], " ? ", "Unknown"
                ),
                "reason": pick(["Too small", "Line\nbreak"]),
                "return_status": pick(
                    ["Approved", "apprvd", "APPRVD", "PENDG", " RJCTD"], "approved"
                ),
                "refund_amount": pick(amounts[:-1], *edge_case_amounts),
                "return_date": pick(
                    ["2019-01-01", "12-31-2018", "2018-11-04T01:30:00"], "2018/01/01"
                ),
            },
        ),
        "products": generate_rows(
            40,
            lambda: {
                "product_id": pick([*product_ids, "unsold"]),
                "product_name": pick(
                    ["Teapot", " Teapot ", "teapot", "100% {wool}", "  ", "Ölkanne"]
                ),
                "brand": pick([None, "Elm", " Oak"]),
                "categories": pick([None, "Kitchen,Tea", "Garden "]),
                "upc": pick(
                    ["0123", "1.23456E+11", "317417000000.9", " 5 "], "4.1E+25", "none"
                ),
            },
        ),
        "vendors": generate_rows(
            9,
            lambda: {
                "vendor_id": pick([*vendor_ids, " V1 "]),
                "vendor_name": pick(["Elm Freight", " Elm Freight", "Oak & Co", " "]),
            },
        ),
    }
