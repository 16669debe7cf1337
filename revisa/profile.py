"""The default review profile: every fixed name, word list and label the jobs use.

The review office's spreadsheets are matched, cleaned and labelled with the values
below. They are plain data so that a caller can build a different profile (another
office, other aliases) without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Cell values that read as "missing" (become SQL NULL) when a sheet is loaded.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unicode White_Space characters, as one regex character class usable by Java
# regexes (Spark) and RE2 (DuckDB).
WHITESPACE_CLASS = (
    "[\t\n\u000b\f\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

# Decision statuses an office reviewer can give a request.
PENDING = "Pendente"
APPROVED_SG = "Deferido SG"
REJECTED_SG = "Indeferido SG"
REFERRED_COC = "Para análise COC."
STATUSES: tuple[str, ...] = (PENDING, APPROVED_SG, REJECTED_SG, REFERRED_COC)

# Reviewer actions in the decision log.
SET_STATUS = "set_status"
SAVE_NOTE = "save_note"

# Substrings that class a free-text past verdict (tested on the lower-cased text,
# denial first, because "indeferido" contains "deferido").
DENIAL_WORDS: tuple[str, ...] = ("indeferido", "negado")
APPROVAL_WORDS: tuple[str, ...] = ("aprovado", "deferido")
DENIED, APPROVED, UNDECIDED = "denied", "approved", "undecided"

# Display labels for request types and past verdicts.
PROBLEM_LABEL_MISSING = "⚪ Não especificado"
PROBLEM_LABEL_QR = "🔴 Quebra de Requisito"
PROBLEM_LABEL_CH = "🟡 Conflito de Horário"
PROBLEM_LABEL_OTHER_MARK = "⚪"
VERDICT_LABEL_MISSING = "📝 Pendente"
VERDICT_MARK_DENIED = "❌"
VERDICT_MARK_APPROVED = "✅"
VERDICT_MARK_UNDECIDED = "📝"

# Request type codes.
QR = "QR"
CH = "CH"

# Report headers of the exported sheet.
HEADER_NOME = "Nome completo"
HEADER_PARECER_SG = "Parecer Serviço de Graduação"
HEADER_OBSERVACAO_SG = "Observação SG"

# Sheet kinds in the upload log.
KIND_HISTORY = "historico"
KIND_REQUESTS = "requerimentos"

# Accepted header spellings, per canonical column, before normalisation.
KEY_ALIASES: tuple[str, ...] = ("nusp", "numero usp", "número usp", "n° usp", "n usp")
HISTORY_ALIASES: dict[str, tuple[str, ...]] = {
    "nusp": KEY_ALIASES,
    "problema": ("problema",),
    "disciplina": ("disciplina",),
    "Ano": ("ano",),
    "Semestre": ("semestre",),
    "parecer": ("parecer",),
}
REQUEST_ALIASES: dict[str, tuple[str, ...]] = {
    "nusp": KEY_ALIASES,
    "Nome completo": ("nome completo", "nome"),
    "problema": ("problema",),
    "link_requerimento": ("link para o requerimento", "links pedidos requerimento", "link_requerimento"),
    "plano_estudo": ("plano de estudo", "link plano de estudos", "plano_estudo"),
    "plano_presenca": ("plano de presença", "link plano de presença", "plano_presenca"),
    "Observação SG": ("observação sg",),
}

# Columns each kind of sheet must have after conformance, in the order gaps are reported.
HISTORY_REQUIRED: tuple[str, ...] = ("nusp", "disciplina", "Ano", "Semestre", "problema", "parecer")
REQUEST_REQUIRED: tuple[str, ...] = (
    "nusp", "Nome completo", "problema", "link_requerimento", "plano_estudo", "plano_presenca",
)

# Column widths of the exported sheet are capped at this many characters.
MAX_COLUMN_WIDTH = 50
# A null cell is measured as the three characters of "nan".
NULL_CELL_WIDTH = 3
# An XLSX sheet holds this many rows, header included.
XLSX_MAX_ROWS = 1_048_576


def normalize_header(text: str) -> str:
    """Python form of the header normalisation: lower-case, strip, spaces to ``_``."""
    return str(text).lower().strip().replace(" ", "_")


@dataclass(frozen=True)
class Profile:
    """Aliases and required columns for both sheet kinds."""

    history_aliases: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(HISTORY_ALIASES))
    request_aliases: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(REQUEST_ALIASES))
    history_required: tuple[str, ...] = HISTORY_REQUIRED
    request_required: tuple[str, ...] = REQUEST_REQUIRED

    def __post_init__(self) -> None:
        for aliases in (self.history_aliases, self.request_aliases):
            seen: dict[str, str] = {}
            for target, names in aliases.items():
                for name in names:
                    norm = normalize_header(name)
                    if seen.setdefault(norm, target) != target:
                        raise ValueError(f"alias {name!r} names both {seen[norm]!r} and {target!r}")

    def alias_rows(self) -> list[tuple[str, str, int, str]]:
        """(kind, target, target_order, normalized alias) for every accepted spelling."""
        rows = []
        for kind, aliases in ((KIND_HISTORY, self.history_aliases), (KIND_REQUESTS, self.request_aliases)):
            for order, (target, names) in enumerate(aliases.items()):
                for name in dict.fromkeys(normalize_header(n) for n in names):
                    rows.append((kind, target, order, name))
        return rows

    def required_rows(self) -> list[tuple[str, str, int]]:
        """(kind, required column, 1-based place in the required list)."""
        rows = []
        for kind, cols in ((KIND_HISTORY, self.history_required), (KIND_REQUESTS, self.request_required)):
            rows.extend((kind, c, i + 1) for i, c in enumerate(cols))
        return rows


DEFAULT_PROFILE = Profile()
