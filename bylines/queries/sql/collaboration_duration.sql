SELECT article_sid, collaboration_duration FROM partnership_spans WHERE collaboration_duration > 0
