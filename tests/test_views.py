from txnlens.functions import masking
from txnlens.operators import views

PII = "source_partition int, source_offset bigint, transaction_id string, name string, credit_card string, ip_address string, location string"


def frame(spark):
    # Made-up personal data for the test.
    rows = [(0, 0, "T2", "Budi", "1234-5678-9012-3456", "10.1.2.3", "Jakarta"),
            (0, 1, "T1", "A", "12", "::1", None),
            (0, 2, None, None, None, None, "X"),
            (0, 3, "T0", "Ölaf", "4111111111111111", "", "Y")]
    return spark.createDataFrame(rows, PII)


def test_masks(spark):
    df = frame(spark)
    got = df.select(masking.mask_card(df.credit_card).alias("c"), masking.mask_name(df.name).alias("n"),
                    masking.mask_ip(df.ip_address).alias("i"), masking.mask_card_strict(df.credit_card).alias("s")
                    ).collect()
    assert [tuple(r) for r in got] == [
        ("****-****-****-3456", "B****i", "10.***.***.***", "****-****-****-3456"),
        ("****-****-****-12", "A****A", "***.***.***.***", "INVALID"),
        (None, None, None, "INVALID"),
        ("****-****-****-1111", "Ö****f", "***.***.***.***", "****-****-****-1111"),
    ]


def test_roles(spark):
    df = frame(spark)
    clear = views.role_masked_view(df, "DATA_AUDITOR").orderBy("source_offset").first()
    assert clear["name"] == "Budi"
    for role in ["FRAUD_ADMIN", "FRAUD_ANALYST", "unknown", None, "data_auditor"]:
        masked = views.role_masked_view(df, role).orderBy("source_offset").first()
        assert masked["name"] == "B****i" and masked["credit_card"] == "****-****-****-3456"


def test_sample_order_and_exports(spark):
    df = frame(spark)
    assert [r["transaction_id"] for r in views.masking_sample(df, "FRAUD_ANALYST", 3).collect()] == ["T0", "T1", "T2"]
    ex = views.masked_exports(df)
    assert ex.count() == 12
    assert {r["name"] for r in ex.filter("role = 'DATA_AUDITOR' and source_offset = 0").collect()} == {"Budi"}
