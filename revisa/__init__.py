"""revisa: Spark jobs for reviewing students' course requests against their history.

Load the office's uploaded sheets, conform and clean them, pair this term's
requests with each student's past requests, compute the review figures, build a
dossier per student, fold reviewers' decisions in from a table or a stream, and
export the decision reports.
"""

__version__ = "0.1.0"
