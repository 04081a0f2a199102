from vulnframe.plans.mentions import name_unlisted_products


def test_longer_names_hide_shorter_ones(spark):
    cpe = spark.createDataFrame([("L", f"cpe:2.3:a:v:{p}:1:*:*:*:*:*:*:*") for p in
                                 ("mail_server", "Acme-Mail_Server", "acme", "server_suite", "-", "*")]
                                + [("L", "cpe:2.3")], "cve_id string, cpe23_uri string")
    desc = spark.createDataFrame([
        ("A", "en", "ACME Mail  Server, and a mail-server; acme."),
        ("B", "en", "Mail server suite"),
        ("C", "es", "acme"), ("L", "en", "acme"), ("D", "en", ""), ("E", "en", "acmes emails"), ("F", "en", None),
    ], "cve_id string, lang string, value string")
    got = {tuple(r) for r in name_unlisted_products(desc, cpe).collect()}
    assert got == {("A", "acme_mail_server", 1), ("A", "mail_server", 1), ("A", "acme", 1),
                   ("B", "mail_server", 1), ("B", "server_suite", 1)}
    assert name_unlisted_products(desc, cpe.limit(0)).count() == 0
