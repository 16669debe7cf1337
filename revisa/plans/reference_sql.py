"""Reference SQL (DuckDB dialect) for the review jobs, used to test them.

Each constant computes what the job of the same name returns, straight from the
five stored tables registered as views under their own names. The SQL is written
the plain, row-at-a-time way (the fan-out join is materialised, the decision fold
is a step-by-step recursive query), so it checks the distributed plans of
:mod:`revisa.plans.jobs` against an independent formulation.
"""

from __future__ import annotations

from revisa import profile as P

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in P.MISSING_TOKENS)
_WS = P.WHITESPACE_CLASS
_STATUSES = ", ".join("'" + s + "'" for s in P.STATUSES)


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _key(col: str) -> str:
    t = f"regexp_replace({_tok(col)}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS BIGINT) END"
    )


def _classify(col: str) -> str:
    low = f"lower({col})"
    return (
        f"CASE WHEN contains({low}, 'indeferido') OR contains({low}, 'negado') THEN 'denied' "
        f"WHEN contains({low}, 'aprovado') OR contains({low}, 'deferido') THEN 'approved' "
        f"ELSE 'undecided' END"
    )


def _problem_label(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN '{P.PROBLEM_LABEL_MISSING}' "
        f"WHEN upper({col}) = 'QR' THEN '{P.PROBLEM_LABEL_QR}' "
        f"WHEN upper({col}) = 'CH' THEN '{P.PROBLEM_LABEL_CH}' "
        f"ELSE '{P.PROBLEM_LABEL_OTHER_MARK} ' || {col} END"
    )


def _verdict_label(col: str) -> str:
    cls = _classify(col)
    return (
        f"CASE WHEN {col} IS NULL THEN '{P.VERDICT_LABEL_MISSING}' "
        f"WHEN {cls} = 'denied' THEN '{P.VERDICT_MARK_DENIED} ' || {col} "
        f"WHEN {cls} = 'approved' THEN '{P.VERDICT_MARK_APPROVED} ' || {col} "
        f"ELSE '{P.VERDICT_MARK_UNDECIDED} ' || {col} END"
    )


def _part(col: str) -> str:
    return f"coalesce(CASE WHEN suffix({col}, '.0') THEN left({col}, length({col}) - 2) ELSE {col} END, 'nan')"


def _period(year: str, sem: str) -> str:
    return f"{_part(year)} || '/' || {_part(sem)}"


def _rate(a: str, d: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif({a} + {d}, 0) * 100.0, 0.0)"


def _present(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '[^{_WS[1:]}'), false)"


_REQUEST_COLS = (
    "request_id, nusp, nome_completo, problema_atual, link_requerimento, plano_estudo, plano_presenca, "
    "parecer_servico_graduacao, observacao_sg, curso"
)

_PRELUDE = f"""
req_all AS (
  SELECT request_id, source_file, line_no, n_usp AS raw_key, {_key('n_usp')} AS nusp,
         {_tok('nome')} AS nome_completo, {_tok('problema')} AS problema_atual,
         {_tok('link_requerimento')} AS link_requerimento, {_tok('plano_estudo')} AS plano_estudo,
         {_tok('plano_presenca')} AS plano_presenca, {_tok('parecer_sg')} AS parecer_servico_graduacao,
         {_tok('observacao_sg')} AS observacao_sg, {_tok('curso')} AS curso
  FROM term_requests),
req AS (SELECT * FROM req_all WHERE nusp IS NOT NULL),
hist_all AS (
  SELECT numero_usp AS raw_key, {_key('numero_usp')} AS nusp,
         {_tok('disciplina')} AS disciplina_historico, {_tok('ano')} AS Ano_historico,
         {_tok('semestre')} AS Semestre_historico, {_tok('problema')} AS problema_historico,
         {_tok('parecer')} AS parecer_historico, {_tok('curso')} AS curso,
         {_tok('observacoes')} AS observacoes, source_file
  FROM request_history),
hist AS (SELECT * FROM hist_all WHERE nusp IS NOT NULL),
joined AS (
  SELECT r.request_id, r.nusp, r.nome_completo, r.problema_atual, r.link_requerimento, r.plano_estudo,
         r.plano_presenca, r.parecer_servico_graduacao, r.observacao_sg, r.curso AS curso_x,
         h.disciplina_historico, h.Ano_historico, h.Semestre_historico, h.problema_historico,
         h.parecer_historico, h.curso AS curso_y, h.observacoes, h.source_file
  FROM req r LEFT JOIN hist h ON r.nusp = h.nusp),
pairs AS (SELECT * FROM joined WHERE disciplina_historico IS NOT NULL),
busiest AS (SELECT nusp FROM req GROUP BY nusp ORDER BY count(*) DESC, nusp LIMIT 1),
events AS (SELECT DISTINCT seq, request_id, action, value FROM review_events),
ordered_events AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS rn FROM events),
fold_steps AS (
  WITH RECURSIVE steps(request_id, rn, status, note, status_before, action) AS (
    SELECT DISTINCT request_id, CAST(0 AS BIGINT), 'Pendente', '', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM ordered_events
    UNION ALL
    SELECT s.request_id, e.rn,
      CASE WHEN e.action = 'set_status'
           THEN CASE WHEN e.value IN ({_STATUSES}) THEN e.value ELSE 'Pendente' END
           ELSE s.status END,
      CASE WHEN e.action = 'set_status'
                AND (CASE WHEN e.value IN ({_STATUSES}) THEN e.value ELSE 'Pendente' END) = 'Pendente' THEN ''
           WHEN e.action = 'save_note' AND s.status <> 'Pendente' THEN coalesce(e.value, '')
           ELSE s.note END,
      s.status, e.action
    FROM steps s JOIN ordered_events e ON e.request_id = s.request_id AND e.rn = s.rn + 1)
  SELECT * FROM steps),
folded AS (
  SELECT request_id, status, note AS justificativa FROM fold_steps
  QUALIFY rn = max(rn) OVER (PARTITION BY request_id)),
defaults AS (
  SELECT r.request_id,
         CASE WHEN f.status IN ({_STATUSES}) THEN f.status ELSE 'Pendente' END AS status,
         CASE WHEN f.status IN ({_STATUSES}) THEN coalesce(f.justificativa, '') ELSE '' END AS justificativa
  FROM req r LEFT JOIN folded f USING (request_id)),
aliases(kind, target, normalized) AS (VALUES
  {", ".join(f"('{k}', '{t}', '{n}')" for k, t, _o, n in P.DEFAULT_PROFILE.alias_rows())}),
required(kind, missing_column, contract_position) AS (VALUES
  {", ".join(f"('{k}', '{c}', {i})" for k, c, i in P.DEFAULT_PROFILE.required_rows())}),
cells AS (
  SELECT source_file, kind, CAST(pos AS INTEGER) AS position, header[pos] AS header,
         replace(regexp_replace(lower(header[pos]), '^{_WS}+|{_WS}+$', '', 'g'), ' ', '_') AS normalized
  FROM (SELECT source_file, kind, header, unnest(range(1, len(header) + 1)) AS pos FROM upload_headers)),
matched AS (
  SELECT c.*, a.target,
         CASE WHEN a.target IS NOT NULL
                   AND row_number() OVER (PARTITION BY c.source_file, a.target ORDER BY c.position) = 1
              THEN a.target END AS renamed
  FROM cells c LEFT JOIN aliases a ON a.kind = c.kind AND a.normalized = c.normalized),
conformed AS (
  SELECT source_file, kind, position, header, normalized,
         CASE WHEN renamed IS NOT NULL THEN renamed
              WHEN count(*) OVER (PARTITION BY source_file, lower(coalesce(renamed, header)) ORDER BY position
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
              THEN header || '_' || CAST(1 + count(*) OVER (PARTITION BY source_file, lower(coalesce(renamed, header))
                                  ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS VARCHAR)
              ELSE header END AS output_name
  FROM matched),
gaps AS (
  SELECT u.source_file, u.kind, r.missing_column, CAST(r.contract_position AS INTEGER) AS contract_position
  FROM upload_headers u JOIN required r ON r.kind = u.kind
  WHERE NOT EXISTS (SELECT 1 FROM conformed c
                    WHERE c.source_file = u.source_file AND c.output_name = r.missing_column)),
flags AS (
  SELECT source_file,
         bool_or(output_name = '{P.HEADER_PARECER_SG}') AS has_parecer,
         bool_or(output_name = '{P.HEADER_OBSERVACAO_SG}') AS has_obs
  FROM conformed GROUP BY source_file),
ensured AS (
  SELECT r.request_id, r.nusp, r.nome_completo, r.problema_atual, r.link_requerimento, r.plano_estudo,
         r.plano_presenca,
         CASE WHEN coalesce(f.has_parecer, false) THEN r.parecer_servico_graduacao ELSE '' END
           AS parecer_servico_graduacao,
         CASE WHEN coalesce(f.has_obs, false) THEN r.observacao_sg ELSE '' END AS observacao_sg,
         r.curso
  FROM req r LEFT JOIN flags f USING (source_file)),
report AS (
  SELECT e.request_id, e.nusp, e.nome_completo, e.problema_atual, e.link_requerimento, e.plano_estudo,
         e.plano_presenca,
         CASE WHEN d.status IS NOT NULL AND d.status <> 'Pendente' THEN d.status
              ELSE e.parecer_servico_graduacao END AS parecer_servico_graduacao,
         CASE WHEN d.status IS NOT NULL AND d.status <> 'Pendente' THEN coalesce(d.justificativa, '')
              ELSE e.observacao_sg END AS observacao_sg,
         e.curso
  FROM ensured e LEFT JOIN folded d USING (request_id))
"""


def _with(body: str) -> str:
    """The prelude's common table expressions, then ``body``.

    A body starting with ``, name AS (...)`` adds its own expressions to the list.
    """
    return f"WITH {_PRELUDE.strip()}\n{body.strip()}\n"


PREPARED_REQUESTS_SQL = _with(f"SELECT {_REQUEST_COLS} FROM req")
CLEAN_KEY_SQL = _with("SELECT request_id, nusp FROM req")
TAGGED_HISTORY_SQL = _with(
    "SELECT nusp, disciplina_historico, Ano_historico, Semestre_historico, problema_historico, "
    "parecer_historico, curso, observacoes, source_file FROM hist"
)
INVALID_KEY_COUNTS_SQL = _with(
    """
SELECT 'history' AS source_table, count(*) AS rows_in, count(*) FILTER (WHERE nusp IS NULL) AS rows_dropped,
       count(*) FILTER (WHERE nusp IS NOT NULL) AS rows_kept FROM hist_all
UNION ALL
SELECT 'requests', count(*), count(*) FILTER (WHERE nusp IS NULL), count(*) FILTER (WHERE nusp IS NOT NULL)
FROM req_all
"""
)
QUARANTINED_ROWS_SQL = _with(
    """
SELECT 'history' AS source_table, source_file, CAST(NULL AS BIGINT) AS request_id, raw_key
FROM hist_all WHERE nusp IS NULL
UNION ALL
SELECT 'requests', source_file, request_id, raw_key FROM req_all WHERE nusp IS NULL
"""
)
SHEET_POSITIONS_SQL = _with(
    "SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) - 1 AS position "
    "FROM term_requests"
)
JOINED_PAIRS_SQL = _with("SELECT * FROM joined")
PAIRS_WITH_COURSE_SQL = _with("SELECT * FROM pairs")
HISTORY_FLAGS_SQL = _with(
    """
SELECT DISTINCT r.nusp,
       EXISTS (SELECT 1 FROM hist h WHERE h.nusp = r.nusp AND h.disciplina_historico IS NOT NULL) AS has_history
FROM req r
"""
)
BUSIEST_STUDENT_REQUESTS_SQL = _with(f"SELECT {_REQUEST_COLS} FROM req WHERE nusp = (SELECT nusp FROM busiest)")
BUSIEST_STUDENT_HISTORY_SQL = _with(
    """
SELECT request_id, nusp, disciplina_historico, Ano_historico, Semestre_historico, problema_historico,
       parecer_historico, curso_y, observacoes, source_file
FROM joined
WHERE nusp = (SELECT nusp FROM busiest)
  AND EXISTS (SELECT 1 FROM joined j WHERE j.nusp = (SELECT nusp FROM busiest)
              AND j.disciplina_historico IS NOT NULL)
"""
)
LABELLED_HISTORY_SQL = _with(
    f"""
SELECT nusp, disciplina_historico AS Disciplina, Ano_historico AS Ano, Semestre_historico AS Semestre,
       {_problem_label('problema_historico')} AS Problema, {_verdict_label('parecer_historico')} AS Parecer
FROM joined j
WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.nusp = j.nusp)
"""
)
REVIEW_KPIS_SQL = _with(
    f"""
, k AS (
  SELECT (SELECT count(*) FROM req) AS requests,
         (SELECT count(DISTINCT nusp) FROM req) AS students,
         (SELECT count(DISTINCT nusp) FROM pairs) AS students_with_history,
         (SELECT count(*) FROM pairs WHERE upper(problema_historico) = 'QR') AS qr_count,
         (SELECT count(*) FROM pairs WHERE upper(problema_historico) = 'CH') AS ch_count,
         (SELECT count(*) FROM pairs WHERE {_classify('parecer_historico')} = 'approved') AS approved,
         (SELECT count(*) FROM pairs WHERE {_classify('parecer_historico')} = 'denied') AS denied)
SELECT requests, students, students_with_history,
       coalesce(CAST(students_with_history AS DOUBLE) / nullif(students, 0) * 100.0, 0.0) AS history_coverage,
       qr_count, ch_count, approved, denied, {_rate('approved', 'denied')} AS approval_rate
FROM k
"""
)
REQUEST_COUNT_SQL = _with("SELECT count(*) AS requests FROM req")
DISTINCT_STUDENTS_SQL = _with(
    "SELECT (SELECT count(DISTINCT nusp) FROM req) AS students, "
    "(SELECT count(DISTINCT nusp) FROM pairs) AS students_with_history"
)
HISTORY_COVERAGE_SQL = _with(
    """
, k AS (SELECT (SELECT count(DISTINCT nusp) FROM req) AS s, (SELECT count(DISTINCT nusp) FROM pairs) AS h)
SELECT coalesce(CAST(h AS DOUBLE) / nullif(s, 0) * 100.0, 0.0) AS coverage,
       printf('%.1f', coalesce(CAST(h AS DOUBLE) / nullif(s, 0) * 100.0, 0.0)) || '%' AS label
FROM k
"""
)
PROBLEM_COUNTS_SQL = _with(
    "SELECT count(*) FILTER (WHERE upper(problema_historico) = 'QR') AS qr_count, "
    "count(*) FILTER (WHERE upper(problema_historico) = 'CH') AS ch_count FROM pairs"
)
APPROVAL_RATE_SQL = _with(
    f"""
, k AS (SELECT count(*) FILTER (WHERE {_classify('parecer_historico')} = 'approved') AS a,
               count(*) FILTER (WHERE {_classify('parecer_historico')} = 'denied') AS d FROM pairs)
SELECT a AS approved, d AS denied, {_rate('a', 'd')} AS approval_rate,
       printf('%.1f', {_rate('a', 'd')}) || '%' AS label
FROM k
"""
)
PERCENT_LABELS_SQL = _with(
    f"""
, k AS (
  SELECT coalesce(CAST((SELECT count(DISTINCT nusp) FROM pairs) AS DOUBLE) * 100.0
                  / nullif((SELECT count(DISTINCT nusp) FROM req), 0), 0.0) AS cov,
         (SELECT {_rate("count(*) FILTER (WHERE " + _classify('parecer_historico') + " = 'approved')",
                        "count(*) FILTER (WHERE " + _classify('parecer_historico') + " = 'denied')")} FROM pairs) AS rate)
SELECT 'history_coverage' AS figure, cov AS value, printf('%.1f', cov) || '%' AS label FROM k
UNION ALL
SELECT 'approval_rate', rate, printf('%.1f', rate) || '%' FROM k
"""
)
PERIOD_COUNTS_SQL = _with(
    f"SELECT {_period('Ano_historico', 'Semestre_historico')} AS period, count(*) AS rows FROM pairs "
    "GROUP BY 1 ORDER BY 1"
)
PERIOD_LABELS_SQL = _with(
    f"SELECT DISTINCT Ano_historico AS ano, Semestre_historico AS semestre, "
    f"{_period('Ano_historico', 'Semestre_historico')} AS period FROM hist"
)
TOP_COURSES_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, disciplina_historico) AS INTEGER) AS rank,
       disciplina_historico AS course, count(*) AS rows
FROM pairs GROUP BY disciplina_historico ORDER BY rank LIMIT 5
"""
)


def _by(key: str, name: str) -> str:
    return _with(
        f"""
, g AS (SELECT {key} AS {name}, count(*) AS rows,
               count(*) FILTER (WHERE {_classify('parecer_historico')} = 'approved') AS approved,
               count(*) FILTER (WHERE {_classify('parecer_historico')} = 'denied') AS denied
        FROM pairs GROUP BY 1)
SELECT {name}, rows, approved, denied, {_rate('approved', 'denied')} AS approval_rate FROM g
"""
    )


APPROVAL_BY_COURSE_SQL = _by("disciplina_historico", "course")
APPROVAL_BY_PERIOD_SQL = _by(_period("Ano_historico", "Semestre_historico"), "period")
APPROVAL_BY_PROBLEM_SQL = _by(_problem_label("problema_historico"), "problem")
APPROVAL_BY_PROGRAMME_SQL = _by("curso_y", "programme")
UNWEIGHTED_KPIS_SQL = _with(
    f"""
, u AS (SELECT * FROM hist h WHERE disciplina_historico IS NOT NULL AND nusp IN (SELECT nusp FROM req)),
k AS (SELECT count(*) AS history_rows, count(DISTINCT nusp) AS students_with_history,
             count(*) FILTER (WHERE upper(problema_historico) = 'QR') AS qr_count,
             count(*) FILTER (WHERE upper(problema_historico) = 'CH') AS ch_count,
             count(*) FILTER (WHERE {_classify('parecer_historico')} = 'approved') AS approved,
             count(*) FILTER (WHERE {_classify('parecer_historico')} = 'denied') AS denied FROM u)
SELECT history_rows, students_with_history, qr_count, ch_count, approved, denied,
       {_rate('approved', 'denied')} AS approval_rate FROM k
"""
)
STUDENT_HISTORY_SUMMARY_SQL = _with(
    f"""
, r AS (SELECT nusp, count(*) AS requests FROM req GROUP BY nusp),
h AS (SELECT nusp, count(*) AS history_rows,
             count(*) FILTER (WHERE upper(problema_historico) = 'QR') AS past_qr,
             count(*) FILTER (WHERE upper(problema_historico) = 'CH') AS past_ch,
             count(*) FILTER (WHERE {_classify('parecer_historico')} = 'approved') AS past_approved,
             count(*) FILTER (WHERE {_classify('parecer_historico')} = 'denied') AS past_denied
      FROM hist WHERE disciplina_historico IS NOT NULL GROUP BY nusp)
SELECT r.nusp, r.requests, coalesce(history_rows, 0) AS history_rows, coalesce(past_qr, 0) AS past_qr,
       coalesce(past_ch, 0) AS past_ch, coalesce(past_approved, 0) AS past_approved,
       coalesce(past_denied, 0) AS past_denied
FROM r LEFT JOIN h USING (nusp)
"""
)
BUSIEST_STUDENTS_SQL = _with(
    """
, c AS (SELECT nusp, count(*) AS history_rows FROM hist GROUP BY nusp ORDER BY history_rows DESC, nusp LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY history_rows DESC, nusp) AS INTEGER) AS rank, c.nusp, history_rows,
       (SELECT count(*) FROM req WHERE req.nusp = c.nusp) AS current_requests,
       CAST(history_rows AS DOUBLE) / (SELECT count(*) FROM hist) AS share
FROM c
"""
)
COURSE_TREND_SQL = _with(
    f"""
SELECT disciplina_historico AS course, {_period('Ano_historico', 'Semestre_historico')} AS period,
       count(*) AS rows,
       count(*) FILTER (WHERE upper(problema_historico) = 'QR') AS qr,
       count(*) FILTER (WHERE upper(problema_historico) = 'CH') AS ch
FROM hist WHERE disciplina_historico IS NOT NULL
GROUP BY 1, 2
"""
)
VERDICT_VOCABULARY_SQL = _with(
    f"SELECT parecer_historico AS parecer, count(*) AS rows, {_classify('parecer_historico')} AS verdict_class "
    "FROM hist GROUP BY parecer_historico"
)
VERDICT_CLASSES_SQL = _with(
    f"SELECT DISTINCT parecer_historico AS parecer, {_classify('parecer_historico')} AS verdict_class FROM hist"
)
PROBLEM_LABELS_SQL = _with(
    f"SELECT DISTINCT problema_historico AS problema, {_problem_label('problema_historico')} AS label FROM hist"
)
VERDICT_LABELS_SQL = _with(
    f"SELECT DISTINCT parecer_historico AS parecer, {_verdict_label('parecer_historico')} AS label FROM hist"
)
ATTACHMENT_FLAGS_SQL = _with(
    f"SELECT request_id, {_present('link_requerimento')} AS has_request_link, "
    f"{_present('plano_estudo')} AS has_study_plan, {_present('plano_presenca')} AS has_attendance_plan FROM req"
)
FIRST_NAMES_SQL = _with(
    "SELECT nusp, nome_completo AS nome FROM req "
    "QUALIFY row_number() OVER (PARTITION BY nusp ORDER BY request_id) = 1"
)
ROSTER_SQL = _with(
    """
, f AS (SELECT nusp, nome_completo AS nome FROM req
        QUALIFY row_number() OVER (PARTITION BY nusp ORDER BY request_id) = 1)
SELECT row_number() OVER (ORDER BY nome ASC NULLS LAST, nusp) AS roster_position, nusp, nome FROM f
"""
)
NAME_VARIANTS_SQL = _with(
    """
SELECT nusp, list_sort(list(DISTINCT nome_completo)) AS names, count(DISTINCT nome_completo) AS variants
FROM req WHERE nome_completo IS NOT NULL GROUP BY nusp HAVING count(DISTINCT nome_completo) >= 2
"""
)
REPEATED_REQUESTS_SQL = _with(
    """
SELECT min(request_id) AS first_request_id, count(*) AS copies, list_sort(list(request_id)) AS request_ids
FROM req
GROUP BY nusp, nome_completo, problema_atual, link_requerimento, plano_estudo, plano_presenca,
         parecer_servico_graduacao, observacao_sg, curso
HAVING count(*) >= 2
"""
)
DUPLICATE_HISTORY_ROWS_SQL = """
SELECT numero_usp, disciplina, ano, semestre, problema, parecer, curso, observacoes, source_file,
       count(*) AS copies
FROM request_history
GROUP BY ALL
HAVING count(*) >= 2
"""
FOLDED_DECISIONS_SQL = _with("SELECT request_id, status, justificativa FROM folded")
DEFAULT_DECISIONS_SQL = _with("SELECT request_id, status, justificativa FROM defaults")
DECISION_PROGRESS_SQL = _with(
    f"""
, s(status, ord) AS (VALUES {", ".join(f"('{s}', {i})" for i, s in enumerate(P.STATUSES))})
SELECT s.status, count(d.request_id) AS requests,
       count(d.request_id) FILTER (WHERE d.justificativa <> '') AS with_note
FROM s LEFT JOIN defaults d ON d.status = s.status
GROUP BY s.status, s.ord ORDER BY s.ord
"""
)
UPSERTED_DECISIONS_SQL = _with(
    f"""
, start AS (
  SELECT request_id,
         CASE WHEN status IN ({_STATUSES}) THEN status ELSE 'Pendente' END AS status,
         CASE WHEN status IN ({_STATUSES}) AND status <> 'Pendente' THEN coalesce(justificativa, '') ELSE ''
         END AS note
  FROM saved_decisions
  UNION ALL
  SELECT DISTINCT request_id, 'Pendente', '' FROM events
  WHERE request_id NOT IN (SELECT request_id FROM saved_decisions)),
up AS (
  WITH RECURSIVE steps(request_id, rn, status, note) AS (
    SELECT request_id, CAST(0 AS BIGINT), status, note FROM start
    UNION ALL
    SELECT s.request_id, e.rn,
      CASE WHEN e.action = 'set_status'
           THEN CASE WHEN e.value IN ({_STATUSES}) THEN e.value ELSE 'Pendente' END
           ELSE s.status END,
      CASE WHEN e.action = 'set_status'
                AND (CASE WHEN e.value IN ({_STATUSES}) THEN e.value ELSE 'Pendente' END) = 'Pendente' THEN ''
           WHEN e.action = 'save_note' AND s.status <> 'Pendente' THEN coalesce(e.value, '')
           ELSE s.note END
    FROM steps s JOIN ordered_events e ON e.request_id = s.request_id AND e.rn = s.rn + 1)
  SELECT * FROM steps)
SELECT request_id, status, note AS justificativa FROM up
QUALIFY rn = max(rn) OVER (PARTITION BY request_id)
"""
)
STALE_DECISIONS_SQL = _with(
    f"""
, stored AS (
  SELECT request_id,
         CASE WHEN status IN ({_STATUSES}) THEN status ELSE 'Pendente' END AS saved_status,
         CASE WHEN status IN ({_STATUSES}) AND status <> 'Pendente' THEN coalesce(justificativa, '') ELSE ''
         END AS saved_note
  FROM saved_decisions),
both_sides AS (
  SELECT coalesce(s.request_id, f.request_id) AS request_id,
         coalesce(s.saved_status, 'Pendente') AS saved_status, coalesce(s.saved_note, '') AS saved_note,
         coalesce(f.status, 'Pendente') AS log_status, coalesce(f.justificativa, '') AS log_note
  FROM stored s FULL OUTER JOIN folded f ON s.request_id = f.request_id)
SELECT * FROM both_sides WHERE saved_status <> log_status OR saved_note <> log_note
"""
)
CONFORMED_HEADERS_SQL = _with("SELECT source_file, position, header, normalized, output_name FROM conformed")
MISSING_COLUMNS_SQL = _with("SELECT source_file, kind, missing_column, contract_position FROM gaps")
HEADER_LAYOUTS_SQL = _with(
    """
, l AS (SELECT u.source_file, u.kind,
               coalesce((SELECT list(output_name ORDER BY position) FROM conformed c
                         WHERE c.source_file = u.source_file), []) AS layout,
               EXISTS (SELECT 1 FROM gaps g WHERE g.source_file = u.source_file) AS has_gap
        FROM upload_headers u)
SELECT kind, layout, count(*) AS sheets, min(source_file) AS first_file, NOT bool_or(has_gap) AS valid
FROM l GROUP BY kind, layout
"""
)
ENSURED_COLUMNS_SQL = _with("SELECT request_id, parecer_servico_graduacao, observacao_sg FROM ensured")
DECIDED_REPORT_SQL = _with(f"SELECT {_REQUEST_COLS} FROM report")
NOT_REJECTED_REPORT_SQL = _with(
    f"SELECT {_REQUEST_COLS} FROM report WHERE parecer_servico_graduacao IS DISTINCT FROM '{P.REJECTED_SG}'"
)
SAVED_DECISIONS_REPORT_SQL = _with(
    f"""
, sd AS (SELECT request_id,
                CASE WHEN status IN ({_STATUSES}) THEN status ELSE 'Pendente' END AS status,
                coalesce(justificativa, '') AS justificativa
         FROM saved_decisions)
SELECT e.request_id, e.nusp, e.nome_completo, e.problema_atual, e.link_requerimento, e.plano_estudo,
       e.plano_presenca,
       CASE WHEN d.status IS NOT NULL AND d.status <> 'Pendente' THEN d.status
            ELSE e.parecer_servico_graduacao END AS parecer_servico_graduacao,
       CASE WHEN d.status IS NOT NULL AND d.status <> 'Pendente' THEN d.justificativa
            ELSE e.observacao_sg END AS observacao_sg,
       e.curso
FROM ensured e LEFT JOIN sd d USING (request_id)
"""
)


def _width(pos: int, col: str, header: str) -> str:
    cell = f"coalesce(length(CAST({col} AS VARCHAR)), {P.NULL_CELL_WIDTH})"
    return (
        f"SELECT CAST({pos} AS INTEGER) AS position, '{header}' AS column_name, "
        f"CAST(least(greatest(coalesce(max({cell}), 0), {len(header)}) + 2, {P.MAX_COLUMN_WIDTH}) AS INTEGER) "
        f"AS width FROM report"
    )


COLUMN_WIDTHS_SQL = _with(
    "\nUNION ALL\n".join(
        _width(i + 1, c, h)
        for i, (c, h) in enumerate(
            [
                ("nusp", "nusp"),
                ("nome_completo", P.HEADER_NOME),
                ("problema_atual", "problema_atual"),
                ("link_requerimento", "link_requerimento"),
                ("plano_estudo", "plano_estudo"),
                ("plano_presenca", "plano_presenca"),
                ("parecer_servico_graduacao", P.HEADER_PARECER_SG),
                ("observacao_sg", P.HEADER_OBSERVACAO_SG),
                ("curso", "curso"),
            ]
        )
    )
)
FILE_QUALITY_SQL = _with(
    """
, counts AS (
  SELECT source_file, 'historico' AS kind, count(*) AS rows, count(*) FILTER (WHERE nusp IS NULL) AS invalid_keys
  FROM hist_all GROUP BY source_file
  UNION ALL
  SELECT source_file, 'requerimentos', count(*), count(*) FILTER (WHERE nusp IS NULL)
  FROM req_all GROUP BY source_file)
SELECT u.source_file, u.kind, coalesce(c.rows, 0) AS rows, coalesce(c.invalid_keys, 0) AS invalid_keys,
       coalesce((SELECT list(missing_column ORDER BY contract_position) FROM gaps g
                 WHERE g.source_file = u.source_file), []) AS missing_columns
FROM upload_headers u LEFT JOIN counts c ON c.source_file = u.source_file AND c.kind = u.kind
"""
)
EVENT_AUDIT_SQL = _with(
    f"""
, fs AS (SELECT request_id, rn, status_before, action FROM fold_steps WHERE rn > 0),
k AS (
  SELECT (SELECT count(*) FROM review_events) AS rows,
         (SELECT count(*) FROM events) AS events,
         (SELECT count(*) FROM events WHERE action NOT IN ('set_status', 'save_note')) AS unknown_action,
         (SELECT count(*) FROM events WHERE action = 'set_status'
            AND NOT coalesce(value IN ({_STATUSES}), false)) AS unknown_status,
         (SELECT count(*) FROM events e WHERE NOT EXISTS
            (SELECT 1 FROM term_requests t WHERE t.request_id = e.request_id)) AS absent_request,
         (SELECT count(*) FROM events e JOIN req_all r USING (request_id) WHERE r.nusp IS NULL) AS dropped_request,
         (SELECT count(*) FROM fs WHERE action = 'save_note' AND status_before = 'Pendente') AS ignored_notes)
SELECT rows, events, rows - events AS redelivered, unknown_action, unknown_status, absent_request,
       dropped_request, ignored_notes
FROM k
"""
)
DECISION_TURNAROUND_SQL = """
WITH e AS (SELECT DISTINCT * FROM review_events),
f AS (SELECT request_id, count(*) AS actions, count(*) FILTER (WHERE action = 'set_status') AS status_changes,
             min(epoch_us(logged_at)) AS first_us
      FROM e GROUP BY request_id),
d AS (SELECT request_id, epoch_us(logged_at) AS decided_us FROM e WHERE action = 'set_status'
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) = 1)
SELECT f.request_id, f.actions, f.status_changes,
       CAST(d.decided_us - f.first_us AS DOUBLE) / 3600000000.0 AS hours_to_latest_status
FROM f LEFT JOIN d USING (request_id)
"""
DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, action, count(DISTINCT seq) AS events,
       count(DISTINCT request_id) AS requests
FROM review_events GROUP BY 1, 2
"""


def _infer(table: str, cols: list[str], text_cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'string' AS inferred_type" for c in text_cols]
    for c in cols:
        v = _tok(c)
        parts.append(
            f"""SELECT '{table}', '{c}',
  CASE WHEN count({v}) = 0 THEN 'double'
       WHEN bool_and({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))
         THEN 'bigint'
       WHEN bool_and({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN 'double'
       WHEN bool_and({v} IS NULL OR {v} IN ('True', 'False')) THEN 'boolean'
       ELSE 'string' END
FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


INFERRED_TYPES_SQL = (
    _infer(
        "request_history",
        ["curso", "observacoes"],
        ["numero_usp", "disciplina", "ano", "semestre", "problema", "parecer"],
    )
    + "\nUNION ALL\n"
    + _infer(
        "term_requests",
        ["curso"],
        ["n_usp", "nome", "problema", "link_requerimento", "plano_estudo", "plano_presenca", "parecer_sg",
         "observacao_sg"],
    )
)

STUDENT_DOSSIERS_SQL = _with(
    f"""
, firsts AS (SELECT nusp, nome_completo AS nome FROM req
             QUALIFY row_number() OVER (PARTITION BY nusp ORDER BY request_id) = 1),
roster AS (SELECT row_number() OVER (ORDER BY nome ASC NULLS LAST, nusp) AS roster_position, nusp, nome
           FROM firsts),
reqs AS (
  SELECT r.nusp,
         list({{'request_id': r.request_id, 'problema_atual': r.problema_atual,
                'has_request_link': {_present('r.link_requerimento')},
                'has_study_plan': {_present('r.plano_estudo')},
                'has_attendance_plan': {_present('r.plano_presenca')},
                'status': d.status, 'justificativa': d.justificativa}} ORDER BY r.request_id) AS requests
  FROM req r JOIN defaults d USING (request_id) GROUP BY r.nusp),
hv AS (
  SELECT j.nusp,
         list({{'Disciplina': disciplina_historico, 'Ano': Ano_historico, 'Semestre': Semestre_historico,
                'Problema': {_problem_label('problema_historico')},
                'Parecer': {_verdict_label('parecer_historico')}}}
              ORDER BY Ano_historico ASC NULLS LAST, Semestre_historico ASC NULLS LAST,
                       disciplina_historico ASC NULLS LAST, {_problem_label('problema_historico')} ASC NULLS LAST,
                       {_verdict_label('parecer_historico')} ASC NULLS LAST) AS history
  FROM joined j WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.nusp = j.nusp) GROUP BY j.nusp)
SELECT ro.nusp, ro.roster_position, ro.nome, reqs.requests, coalesce(hv.history, []) AS history
FROM roster ro LEFT JOIN reqs USING (nusp) LEFT JOIN hv USING (nusp)
"""
)

# Job name -> reference SQL.
# Every request's status on every day, from the actions logged until then.
BACKLOG_BY_DAY_SQL = _with(
    f"""
, logged AS (
  SELECT DISTINCT seq, request_id, CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day, action,
         CASE WHEN value IN ({_STATUSES}) THEN value ELSE 'Pendente' END AS status
  FROM review_events),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM logged),
standing AS (
  SELECT d.day, r.request_id, coalesce(arg_max(l.status, l.seq), 'Pendente') AS status
  FROM days d CROSS JOIN req r
  LEFT JOIN logged l ON l.request_id = r.request_id AND l.day <= d.day AND l.action = 'set_status'
  GROUP BY ALL)
SELECT d.day, s.status, count(t.request_id) AS requests
FROM days d CROSS JOIN (SELECT unnest([{_STATUSES}]) AS status) s
LEFT JOIN standing t ON t.day = d.day AND t.status = s.status
GROUP BY ALL
"""
)
_NAME_KEY = (
    f"nullif(regexp_replace(regexp_replace(nfc_normalize(lower(nome_completo)), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g'), '')"
)
SUGGESTED_NUMBERS_SQL = _with(
    f"""
SELECT b.request_id, b.raw_key, b.nome_completo AS nome, count(DISTINCT g.nusp) AS candidates,
       CASE WHEN count(DISTINCT g.nusp) = 1 THEN min(g.nusp) END AS suggested_nusp
FROM (SELECT *, {_NAME_KEY} AS name_key FROM req_all WHERE nusp IS NULL) b
LEFT JOIN (SELECT nusp, {_NAME_KEY} AS name_key FROM req) g USING (name_key)
GROUP BY ALL
"""
)

_TERMS = f"""
, termed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(label, 'º$', ''), '[0-9]{{4}}/[12]') THEN regexp_replace(label, 'º$', '') END AS term
  FROM (SELECT *, {_period('Ano_historico', 'Semestre_historico')} AS label FROM hist))
"""
FIGURES_BY_TERM_SQL = _with(
    f"""
{_TERMS}
, now AS (SELECT term, nusp, row_number() OVER () AS id FROM termed WHERE term IS NOT NULL),
seen AS (
  SELECT n.term, n.id, n.nusp, h.nusp IS NOT NULL AS known, h.problema_historico AS problem, {_classify('h.parecer_historico')} AS class
  FROM now n LEFT JOIN termed h ON h.nusp = n.nusp AND h.term < n.term AND h.disciplina_historico IS NOT NULL)
SELECT term, count(DISTINCT id) AS requests, count(DISTINCT nusp) AS students,
       count(DISTINCT nusp) FILTER (WHERE known) AS students_with_history,
       CAST(count(DISTINCT nusp) FILTER (WHERE known) AS DOUBLE) / count(DISTINCT nusp) * 100.0 AS history_coverage,
       count(*) FILTER (WHERE known AND upper(problem) = 'QR') AS qr_count,
       count(*) FILTER (WHERE known AND upper(problem) = 'CH') AS ch_count,
       count(*) FILTER (WHERE known AND class = 'approved') AS approved,
       count(*) FILTER (WHERE known AND class = 'denied') AS denied,
       {_rate("count(*) FILTER (WHERE known AND class = 'approved')", "count(*) FILTER (WHERE known AND class = 'denied')")} AS approval_rate
FROM seen GROUP BY term
"""
)


def _trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"


CONSOLIDATED_HISTORY_SQL = _with(
    f"""
{_TERMS}
, keyed AS (
  SELECT t.*, lower({_trim('disciplina_historico')}) AS course, lower({_trim('problema_historico')}) AS type,
         coalesce(u.uploaded_at, TIMESTAMPTZ '1000-01-01 00:00:00+00') AS uploaded_at
  FROM termed t LEFT JOIN upload_headers u USING (source_file)),
comparable AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY nusp, term, course, type ORDER BY uploaded_at DESC, source_file DESC) AS newest
  FROM keyed WHERE term IS NOT NULL AND course IS NOT NULL AND type IS NOT NULL AND nusp <> 9000000)
SELECT DISTINCT nusp, disciplina_historico, Ano_historico, Semestre_historico, problema_historico, parecer_historico, curso, observacoes, source_file
FROM comparable WHERE source_file = newest
UNION ALL
SELECT nusp, disciplina_historico, Ano_historico, Semestre_historico, problema_historico, parecer_historico, curso, observacoes, source_file
FROM keyed WHERE term IS NULL OR course IS NULL OR type IS NULL OR nusp = 9000000
"""
)
CLASHING_COURSES_SQL = _with(
    f"""
{_TERMS}
, clashes AS (
  SELECT DISTINCT nusp, term, upper({_trim('disciplina_historico')}) AS course FROM termed
  WHERE upper(problema_historico) = 'CH' AND term IS NOT NULL AND nusp <> 9000000)
SELECT a.course AS course_a, b.course AS course_b, count(DISTINCT nusp) AS students, count(DISTINCT term) AS terms, max(term) AS last_term
FROM clashes a JOIN clashes b USING (nusp, term) WHERE a.course < b.course AND a.course <> '' GROUP BY ALL
"""
)

REFERENCE_SQL = {
    "prepare_inputs": PREPARED_REQUESTS_SQL,
    "clean_key": CLEAN_KEY_SQL,
    "tag_columns": TAGGED_HISTORY_SQL,
    "invalid_key_counts": INVALID_KEY_COUNTS_SQL,
    "quarantine_invalid_keys": QUARANTINED_ROWS_SQL,
    "assign_request_id": SHEET_POSITIONS_SQL,
    "join_history": JOINED_PAIRS_SQL,
    "with_history": PAIRS_WITH_COURSE_SQL,
    "history_flag": HISTORY_FLAGS_SQL,
    "student_requests": BUSIEST_STUDENT_REQUESTS_SQL,
    "student_history": BUSIEST_STUDENT_HISTORY_SQL,
    "history_view": LABELLED_HISTORY_SQL,
    "review_kpis": REVIEW_KPIS_SQL,
    "request_count": REQUEST_COUNT_SQL,
    "distinct_students": DISTINCT_STUDENTS_SQL,
    "history_coverage": HISTORY_COVERAGE_SQL,
    "problem_counts": PROBLEM_COUNTS_SQL,
    "approval_rate": APPROVAL_RATE_SQL,
    "percent_label": PERCENT_LABELS_SQL,
    "period_distribution": PERIOD_COUNTS_SQL,
    "period_key": PERIOD_LABELS_SQL,
    "top_courses": TOP_COURSES_SQL,
    "approval_rate_by_course": APPROVAL_BY_COURSE_SQL,
    "approval_rate_by_period": APPROVAL_BY_PERIOD_SQL,
    "approval_rate_by_problem": APPROVAL_BY_PROBLEM_SQL,
    "approval_rate_by_programme": APPROVAL_BY_PROGRAMME_SQL,
    "unweighted_kpis": UNWEIGHTED_KPIS_SQL,
    "student_history_summary": STUDENT_HISTORY_SUMMARY_SQL,
    "busiest_students": BUSIEST_STUDENTS_SQL,
    "kpis_by_term": FIGURES_BY_TERM_SQL,
    "consolidate_history": CONSOLIDATED_HISTORY_SQL,
    "clashing_courses": CLASHING_COURSES_SQL,
    "verdict_vocabulary": VERDICT_VOCABULARY_SQL,
    "course_request_trend": COURSE_TREND_SQL,
    "classify_verdict": VERDICT_CLASSES_SQL,
    "problem_label": PROBLEM_LABELS_SQL,
    "verdict_label": VERDICT_LABELS_SQL,
    "attachment_status": ATTACHMENT_FLAGS_SQL,
    "first_per_student": FIRST_NAMES_SQL,
    "student_roster": ROSTER_SQL,
    "name_variants": NAME_VARIANTS_SQL,
    "repeated_requests": REPEATED_REQUESTS_SQL,
    "duplicate_history_rows": DUPLICATE_HISTORY_ROWS_SQL,
    "fold_decisions": FOLDED_DECISIONS_SQL,
    "default_decisions": DEFAULT_DECISIONS_SQL,
    "decision_progress": DECISION_PROGRESS_SQL,
    "upsert_decisions": UPSERTED_DECISIONS_SQL,
    "stale_decisions": STALE_DECISIONS_SQL,
    "conform_columns": CONFORMED_HEADERS_SQL,
    "require_columns": MISSING_COLUMNS_SQL,
    "header_layouts": HEADER_LAYOUTS_SQL,
    "ensure_decision_columns": ENSURED_COLUMNS_SQL,
    "apply_decisions": DECIDED_REPORT_SQL,
    "not_rejected": NOT_REJECTED_REPORT_SQL,
    "report_from_saved_decisions": SAVED_DECISIONS_REPORT_SQL,
    "column_widths": COLUMN_WIDTHS_SQL,
    "file_quality_report": FILE_QUALITY_SQL,
    "decision_event_audit": EVENT_AUDIT_SQL,
    "daily_review_activity": DAILY_ACTIVITY_SQL,
    "decision_turnaround": DECISION_TURNAROUND_SQL,
    "review_backlog_by_day": BACKLOG_BY_DAY_SQL,
    "suggest_student_numbers": SUGGESTED_NUMBERS_SQL,
    "infer_types": INFERRED_TYPES_SQL,
    "student_dossiers": STUDENT_DOSSIERS_SQL,
    "sink_xlsx": PREPARED_REQUESTS_SQL,
    "export_reports": DECIDED_REPORT_SQL,
    "review_session": REVIEW_KPIS_SQL,
    "stream_decisions": FOLDED_DECISIONS_SQL,
    "stream_decision_progress": DECISION_PROGRESS_SQL,
    "stream_request_ingest": PREPARED_REQUESTS_SQL,
    "stream_review_kpis": REVIEW_KPIS_SQL,
}
