-- The raw log rows of one topic, redelivered copies included.
SELECT topic, batch_id, msg_seq, published_at, value FROM feed_messages WHERE topic = 'fuel/prices/zone-0000'
