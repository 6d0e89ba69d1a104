"""Schemas for all input and result tables, with columns in table order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sessionlens.functions.buckets import BUCKETS

Schema = Mapping[str, str]

ACTION_SCHEMA: Schema = {
    "date": "string",
    "user_id": "bigint",
    "session_id": "string",
    "page_id": "bigint",
    "action_time": "string",
    "search_keyword": "string",
    "click_category_id": "bigint",
    "click_product_id": "bigint",
    "order_category_ids": "string",
    "order_product_ids": "string",
    "pay_category_ids": "string",
    "pay_product_ids": "string",
}

ACCOUNT_SCHEMA: Schema = {
    "id": "bigint",
    "unified_code": "string",  # account holder's registration code
    "org_no": "string",  # branch
    "zhmc": "string",  # account holder's name
    "hqckzh": "string",  # account number
    "yxjgmc": "string",  # servicing office
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "user_visit_action": ACTION_SCHEMA,
    "action_log_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "logged_at": "timestamp_ntz",
        "line": "string",
    },
    "user_info": {
        "user_id": "bigint",
        "username": "string",
        "name": "string",
        "age": "int",
        "professional": "string",
        "city": "string",
        "sex": "string",
    },
    "product_info": {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    "analysis_task": {
        "task_id": "bigint",
        "task_name": "string",
        "create_time": "string",
        "start_time": "string",
        "finish_time": "string",
        "task_type": "string",
        "task_status": "string",
        "task_param": "string",
    },
    "guarantee_edge": {
        "src_code": "bigint",
        "src_name": "string",
        "dst_code": "bigint",
        "dst_name": "string",
        "amount": "double",
    },
    "ledger_entry": {
        "org_no": "string",  # branch
        "hqckzh": "string",  # account number
        "jdbz": "string",  # debit/credit indicator
        "jyje": "double",  # transaction amount
        "zhye": "double",  # balance after the transaction
        "hxjyrq": "string",  # transaction date, yyyyMMdd
        "hxjysj": "string",  # transaction time, HHmmss
    },
    "account_wide": ACCOUNT_SCHEMA,
    "account_delta": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **ACCOUNT_SCHEMA,
    },
    "emp": {
        "empno": "bigint",
        "ename": "string",
        "job": "string",
        "mgr": "bigint",
        "hiredate": "date",
        "sal": "double",
        "comm": "double",
        "deptno": "bigint",
    },
    "dept": {"deptno": "bigint", "dname": "string", "loc": "string"},
    "salgrade": {"grade": "bigint", "losal": "double", "hisal": "double"},
}

RESULT_SCHEMAS: Mapping[str, Schema] = {
    "session_aggr_stat": {
        "task_id": "bigint",
        "session_count": "bigint",
        **{bucket.ratio_column: "double" for bucket in BUCKETS},
    },
    "session_random_extract": {
        "task_id": "bigint",
        "session_id": "string",
        "start_time": "timestamp_ntz",
        "search_keywords": "string",
        "click_category_ids": "string",
    },
    "session_detail": {
        "task_id": "bigint",
        **{name: dtype for name, dtype in ACTION_SCHEMA.items() if name != "date"},
    },
    "top10_category": {
        "task_id": "bigint",
        "category_id": "bigint",
        "click_count": "bigint",
        "order_count": "bigint",
        "pay_count": "bigint",
    },
    "top10_session": {
        "task_id": "bigint",
        "category_id": "bigint",
        "session_id": "string",
        "click_count": "bigint",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )
