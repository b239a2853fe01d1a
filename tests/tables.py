"""Hospital test datasets stored as Parquet files and queried through DuckDB views."""

import duckdb

TABLE_NAMES = (
    "encounters",
    "encounter_updates",
    "encounter_csv_lines",
    "patients",
    "lab_results",
    "claims",
    "intake_forms",
    "patient_links",
    "patient_requests",
    "outside_records",
    "facilities",
    "deid_configs",
    "catalog_columns",
    "approved_configs",
    "orders",
)

_HEADER = (
    "patient_id,encounter_id,facility,admission_date,discharge_date,last_updated_date,"
    "drg,race,age,cost_encounter"
)

# Edge-case rows to append to each table. All are synthetic, including IDs and malformed lines.
_EDGE_CASE_QUERIES = {
    "encounters": [
        "SELECT NULL AS patient_id FROM range(6)",
        """SELECT 7 AS patient_id, 'AA1' AS encounter_id, 40000 AS facility, 3516 AS drg, 40 AS age,
                  DATE '2023-03-10' AS admission_date, DATE '2023-03-14' AS discharge_date,
                  DATE '2023-03-20' AS last_updated_date, 5500.0 AS cost_encounter
           FROM range(1000)""",
        """SELECT * REPLACE (unnest(['nan', 'nan', 'inf', '-inf', '-0.0', '0.0', '-499.9', '-500',
                                     '500', '1499.9999999999998']::DOUBLE[]) AS cost_encounter)
           FROM (FROM encounters WHERE year(admission_date) = 2022 ORDER BY ALL LIMIT 6)""",
        """SELECT * REPLACE (unnest([-9223372036854775807, 0, 9, 10, 9223372036854775807])
                                 AS patient_id,
                             unnest(['', ' ', 'aa1', 'ｚ', '😀']) AS encounter_id)
           FROM (FROM encounters ORDER BY ALL LIMIT 3)""",
    ],
    "encounter_updates": [
        """SELECT -1 - range // 2 AS update_id, range // 2 = 3 AS is_deleted, 8 AS patient_id,
                  TIMESTAMPTZ '2025-03-01 02:00:00+00' AS received_at, 'AA1' AS encounter_id,
                  DATE '2023-03-20' AS last_updated_date, 'nan'::DOUBLE AS cost_encounter
           FROM range(100)""",
        """SELECT unnest([-101, -102, -103, -104]) AS update_id, false AS is_deleted,
                  TIMESTAMPTZ '2025-03-03 00:30:00+00' AS received_at,
                  unnest([NULL, '', '😀', 'brand new']) AS encounter_id""",
    ],
    "encounter_csv_lines": [
        f"""SELECT 'a b+c%20é.csv' AS file_name, unnest(range(3, 27, 3)) AS line_no, unnest([
                '{_HEADER}', ',,,,,,,,,', '"","","","","","","","","",""', '', ' ', '{_HEADER}',
                '-0, x ,007,2024-02-29,,,1,"a,""b"" ",2,-0.0',
                '1,x,1e3,,,,1,r,2,3']) AS line_text""",
        f"""SELECT 'blank_first.csv' AS file_name, unnest([1, 2, 3]) AS line_no,
                   unnest(['', '{_HEADER}', ',,,,,,,,,']) AS line_text""",
        f"SELECT 'header_only.csv' AS file_name, 1 AS line_no, '{_HEADER}' AS line_text",
    ],
    "patients": ["SELECT 7 AS patient_id, '' AS full_name, 'nan'::FLOAT AS weight_kg"],
    "lab_results": [
        """SELECT -1 - range // 50 AS result_id, 7 AS patient_id, 'ss1' AS encounter_id,
                  true AS is_abnormal, '\\xFF\\x00'::BLOB AS specimen_tag,
                  TIMESTAMPTZ '2024-11-03 05:30:00+00' + to_hours(range // 50) AS collected_at,
                  TIMESTAMP '2023-11-11 02:30:00.000001' AS reported_local,
                  (['nan', 'inf', '-inf', '-0.0', '0']::DOUBLE[])[1 + range // 50] AS result_value,
                  'id 7,7x 77 é7 SS1 ß1 fi2' AS remarks
           FROM range(250)""",
        "SELECT -9 AS result_id, 'ﬁ2' AS encounter_id, ''::BLOB AS specimen_tag, '' AS remarks",
    ],
    "claims": [
        """SELECT unnest([-1, -2, -3, -4]) AS claim_id, 'AA1' AS encounter_id,
                  unnest(['24.999999999', '25', '-25', '9999999999999999999999999924.999999999'])
                      ::DECIMAL(38, 9) AS paid_amount,
                  unnest([-0.50, 49.99, -50, 9999999999.99])::DECIMAL(12, 2) AS billed_amount""",
    ],
    "patient_links": [
        """SELECT -1 - range AS link_id, 7 + (range * 37) % 101 AS patient_id,
                  7 + (range * 37 + 37) % 101 AS linked_patient_id
           FROM range(100)""",
    ],
    "patient_requests": [
        """SELECT -1 - range AS request_id, if(range < 18, 7, 9) AS patient_id,
                  if(range < 18, 'access', if(range = 18, 'withdraw', 'consent')) AS request_kind,
                  TIMESTAMPTZ '2024-01-01 00:00:00+00' AS requested_at
           FROM range(20)""",
    ],
    "outside_records": [
        "SELECT -1 AS record_id, DATE '2024-06-01' AS visit_date, 40000 AS facility",
        """SELECT -2 - range AS record_id, 40000 AS facility, DATE '2023-03-11' AS visit_date,
                  41 AS age, 7 AS confirmed_patient_id
           FROM range(30)""",
    ],
    "catalog_columns": [
        """SELECT -1 AS table_id, unnest(['42', '😀', 'visit_date', 'patient_id']) AS column_name,
                  unnest(['int', 'void', 'string', 'map<int,int>']) AS data_type""",
    ],
    "approved_configs": ["SELECT -2 AS table_id"],
    "deid_configs": [
        "SELECT 'all null' AS config_name",
        """SELECT 'shouted' AS config_name, 'Spark_Catalog.RAW.Facilities' AS table_name_input,
                  'raw.patients' AS table_name_output, [NULL, 3] AS scale_date_movement,
                  ['beds', '-9223372036854775808'] AS columns_bucketed""",
        """SELECT 'blank buckets' AS config_name, 'raw.claims' AS table_name_input,
                  ['', '5', NULL, '5'] AS columns_bucketed""",
    ],
}


class Tables:
    def __init__(self, folder):
        self.path = str(folder)
        self.duck = duckdb.connect()
        for name in TABLE_NAMES:
            self.duck.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def arrow(self, sql):
        return self.duck.sql(sql).to_arrow_table()

    def rows(self, sql):
        return self.duck.sql(sql).fetchall()

    def count(self, name):
        return self.rows(f"SELECT count(*) FROM {name}")[0][0]


def write_awkward_tables(source, folder):
    """Copy the tables, adding edge-case values and duplicates that make up a third of the rows."""
    for name in TABLE_NAMES:
        source.duck.execute(f"CREATE OR REPLACE TABLE grown AS FROM {name}")
        for query in _EDGE_CASE_QUERIES.get(name, ()):
            source.duck.execute(f"INSERT INTO grown BY NAME {query}")
        source.duck.execute(f"COPY grown TO '{folder}/{name}.parquet'")


def write_empty_tables(source, folder):
    """Write an empty copy of each table, except for the two static tables, which keep their rows."""
    for name in TABLE_NAMES:
        keep_rows = name in ("facilities", "deid_configs")
        source.duck.execute(
            f"COPY (FROM {name} WHERE {keep_rows}) TO '{folder}/{name}.parquet'"
        )
