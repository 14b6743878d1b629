"""Streaming jobs that process result files as they arrive, instead of once a day.

Each is called like a batch job: it processes all new files and returns its stored table. With
``poll_seconds`` it keeps polling for more. Called again with the same ``output``, it resumes from
its checkpoint without losing or duplicating rows.

Results can arrive weeks late and none may be dropped, so there are no watermarks. For the same
reason, Spark's state store holds only state that is bounded by the number of rules. State that grows
with history is stored in the job's own table, where a micro-batch touches only the months it covers.

``sql/`` defines each job's final table in plain SQL. The tests compare the two.
"""
