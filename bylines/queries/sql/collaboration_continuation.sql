SELECT article_sid, collaboration_continuation
FROM partnership_spans WHERE collaboration_continuation > 0
