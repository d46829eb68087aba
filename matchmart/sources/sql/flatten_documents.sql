SELECT delivery_id, nullif(COLUMNS(* EXCLUDE (delivery_id))::VARCHAR, '')
FROM (
    SELECT
        * EXCLUDE (fetched_at, received_at, venue, goalscorer, cards, lineup),
        venue.city AS venue_city,
        venue.capacity AS venue_capacity,
        venue.pitch.surface AS venue_pitch_surface,
        venue.pitch.covered AS venue_pitch_covered
    FROM match_documents
)
