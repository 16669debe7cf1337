"""A small hand-built term with odd rows, as raw tables.

All names, numbers, links and notes are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisa.sources.tables import HISTORY_RAW_COLUMNS, REQUEST_RAW_COLUMNS

# numero_usp, disciplina, ano, semestre, problema, parecer, curso, observacoes, source_file
HISTORY_ROWS = [
    ("1001", "ZAB0101", "2022", "1", "QR", "Aprovado", "EA", None, "h.csv"),
    ("1001", "ZEA0202", "2022", "2", "ch", "Indeferido", "EA", None, "h.csv"),
    ("1002", "ZAB0101", "2023", "1", "qr", "DEFERIDO", "MV", None, "h.csv"),
    ("1002.0", "ZMV0303", "2023", "1", "QR", "Negado", "MV", None, "h.csv"),
    ("1002", "", "2023", "2", "QR", "Aprovado", "MV", None, "h.csv"),
    ("1003", "", "2021", "1", "QR", "Aprovado", "ZO", None, "h.csv"),
    ("1005", "ZAZ0404", "2023", "2", "QR ", "Não aprovado", "EB", None, "h.csv"),
    ("1005", "ZEB0505", "2021", "2", "", "", "EB", None, "h.csv"),
    ("1005", "ZEB0606", "", "1", "Outro", "Reprovado", "EB", None, "h.csv"),
    ("1005", "NA", "2022", "1", "CH", "Negado", "EB", None, "h.csv"),
    ("abc", "ZAB0101", "2022", "1", "QR", "Aprovado", "EA", None, "h.csv"),
    ("9999", "ZAB0101", "2022", "1", "QR", "Aprovado", "EA", None, "h.csv"),
]

# request_id, source_file, line_no, n_usp, nome, problema, link_requerimento, plano_estudo,
# plano_presenca, parecer_sg, observacao_sg, curso
REQUEST_ROWS = [
    (0, "r.csv", 1, "1001", "Bruna Lima", "QR", "https://example.org/r/0", "https://example.org/e/0", "", "", "", "EA"),
    (1, "r.csv", 2, "x", "Sem Número", "QR", "", "", "", "", "", "EA"),
    (2, "r.csv", 3, "1001", "Bruna L.", "CH", "https://example.org/r/2", "  ", "https://example.org/p/2", "",
     "nota antiga", "EA"),
    (3, "r.csv", 4, "1002.9", "Álvaro Reis", "QR", "https://example.org/r/3", "", "", "Indeferido SG",
     "fora do prazo", "MV"),
    (4, "r.csv", 5, "001003", "ana Souza", "CH", "", "", "", "", "", "ZO"),
    (5, "r.csv", 6, "1004", "", "QR", "https://example.org/r/5", "", "", "", "", "ZO"),
    (6, "r.csv", 7, "1005", "Zeca Prado", "", "https://example.org/r/6", "N/A", "", "indeferido sg", "", "EB"),
    (7, "r.csv", 8, "", "Vazio", "CH", "", "", "", "", "", "EB"),
]

# seq, request_id, action, value
EVENT_ROWS = [
    (1, 0, "set_status", "Deferido SG"),
    (2, 0, "save_note", "ok"),
    (3, 0, "set_status", "Indeferido SG"),
    (4, 2, "set_status", "Indeferido SG"),
    (5, 2, "save_note", "sem plano"),
    (6, 2, "set_status", "Pendente"),
    (7, 2, "set_status", "Deferido SG"),
    (8, 3, "set_status", "Talvez"),
    (9, 4, "save_note", "cedo demais"),
    (10, 4, "set_status", "Para análise COC."),
    (11, 1, "set_status", "Deferido SG"),
]

HEADER_ROWS = [
    ("h.csv", "historico", ["Número USP", "Disciplina", " ANO ", "Semestre", "Problema", "Parecer", "Curso"]),
    (
        "r.csv",
        "requerimentos",
        ["N° USP", "Nome", "Problema", "Link para o requerimento", "Plano de estudo", "Plano de presença",
         "Parecer Serviço de Graduação", "observação sg", "Curso"],
    ),
]


def history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HISTORY_ROWS, ", ".join(f"{c} string" for c in HISTORY_RAW_COLUMNS))


def requests(spark: SparkSession) -> DataFrame:
    types = {"request_id": "bigint", "line_no": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in REQUEST_RAW_COLUMNS)
    return spark.createDataFrame(REQUEST_ROWS, schema)


def events(spark: SparkSession, rows=EVENT_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "seq bigint, request_id bigint, action string, value string")


def headers(spark: SparkSession, rows=HEADER_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "source_file string, kind string, header array<string>")
