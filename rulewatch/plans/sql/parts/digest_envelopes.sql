-- The digest messages without their bodies.
SELECT * EXCLUDE (as_of) FROM $digest_outbox_catch_up WHERE as_of = '2000-03-14'
