"""DuckDB SQL for decoding messages from the research topics."""

from ledgerwind.ingest.decode_sql import split_sql, typed_sql
from ledgerwind.layouts import RESEARCH_MESSAGE

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def json_object_sql(text: str) -> str:
    """Build a SQL expression that casts `text` to JSON if it is a single valid object, and is null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END"


CSV_MESSAGES = typed_sql(
    split_sql(
        "(SELECT *, decode(payload) AS line_text FROM research_csv_topic)",
        RESEARCH_MESSAGE,
    )
)

JSON_MESSAGES = f"""(
    SELECT message_id, broker_ts, make_timestamp(epoch_us(broker_ts)) AS utc, payload, body IS NOT NULL AS well_formed,
           body ->> 'Record_ID' AS record_id, body ->> 'Program_Year' AS program_year,
           body ->> 'Change_Type' AS change_type, body ->> 'Payment_Publication_Date' AS payment_publication_date,
           body ->> 'Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID' AS payer_id,
           body ->> 'Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name' AS payer,
           CASE WHEN json_type(body, '$.Total_Amount_of_Payment_USDollars') IN {NUMBER_TYPES}
                THEN TRY_CAST(body ->> 'Total_Amount_of_Payment_USDollars' AS DECIMAL(18, 2)) END AS amount,
           TRY_CAST(body ->> 'Date_of_Payment' AS TIMESTAMPTZ) AS paid_on
    FROM (SELECT *, {json_object_sql('decode(payload)')} AS body FROM research_json_topic))"""
