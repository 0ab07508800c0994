"""Three CSV datasets small enough to verify by hand. All people and accounts are synthetic test data."""

from pathlib import Path

FILES = {
    "accounts": """account_id,customer_id,account_type,balance
acc_1,cust_1,checking,100.5
acc_2,cust_2,savings,40
acc_2,cust_2,savings,40
acc_3,cust_1,savings,
acc_4,cust_3,checking,7
""",
    "customers": """customer_id,customer_name,join_date
cust_1,"Lee, ""Al""
Ann",2020-05-01
cust_2,Bo Berg,soon
cust_3,Cy Dahl,N/A
""",
    "transactions": """transaction_id,account_id,transaction_date,amount,transaction_type
1,acc_1,2024-07-05,500,deposit
2,acc_1,2024-07-28,1000.01,deposit
3,acc_1,2023-01-02,20,withdrawal
4,acc_2,2024-07-05,30,withdrawal
5,acc_2,2024-02-30,10,deposit
6,acc_3,2024-07-05,5000,deposit
7,acc_4,2024-07-06,1,fee
8,acc_1,2024-07-05,NaN,deposit
9,,2024-07-05,5,deposit
10,acc_1,2024-07-05,NA,None
""",
}


def write_sources(directory: Path, **overrides: str | None) -> str:
    """Write ``<dataset>.csv`` for each dataset. ``overrides`` replaces a file's content; None skips the file."""
    directory.mkdir(exist_ok=True)
    for dataset, content in {**FILES, **overrides}.items():
        if content is not None:
            (directory / f"{dataset}.csv").write_text(content, encoding="utf-8")
    return str(directory)
