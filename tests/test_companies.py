from sessionlens.operators.companies import merge_companies
from sessionlens.queries.accounts import company_master_job
from tests.comparing import assert_rows_equal
from tests.rows import make_df, write_tables


def make_account_holder(account_id, name, unified_code=None):
    return {"id": account_id, "zhmc": name, "unified_code": unified_code}


def test_transitive_name_and_code_matches_merge_into_one_company(spark, tmp_path):
    accounts = [
        *(
            make_account_holder(1, " ELM Ltd ", "X"),
            make_account_holder(2, "Oak", "X"),
            make_account_holder(3, "oak", ""),
        ),
        *(
            make_account_holder(4, "Élan", ""),
            make_account_holder(5, "élan"),
            make_account_holder(6, "  ", "oak"),
            make_account_holder(7, "\toak", "x"),
        ),
    ]
    guarantees = [
        {"src_code": 9, "src_name": "elm ltd", "dst_code": 1},
        {"src_code": 9, "src_name": "Ash"},
        {"src_code": 9, "src_name": "ASH", "dst_name": "élan"},
    ]
    data_dir = write_tables(
        tmp_path / "in", account_wide=accounts, guarantee_edge=guarantees
    )

    actual = company_master_job(spark, data_dir, str(tmp_path))

    merged = [("guarantee", 9), ("account", 1), ("account", 2), ("account", 3)]
    unmatched = [
        ("account", 4, "Élan"),
        ("account", 5, "élan"),
        ("account", 6, None),
        ("account", 7, "\toak"),
    ]
    expected = [(*record_key, "guarantee", 9, 4, "elm ltd") for record_key in merged]
    expected += [
        (*record_key, *record_key, 1, name)
        for *record_key, name in [*unmatched, ("guarantee", 1, None)]
    ]
    assert_rows_equal(actual, expected)
    assert spark.read.parquet(str(tmp_path / "companies")).count() == 6


def test_name_shared_by_many_accounts_avoids_join_explosion(spark):
    accounts = spark.range(200_000).selectExpr(
        "id", "'same' AS zhmc", "string(id div 2) AS unified_code"
    )
    master = merge_companies(accounts, make_df(spark, "guarantee_edge", []))
    assert_rows_equal(master.companies, [("account", 0, 200_000, "same")])
