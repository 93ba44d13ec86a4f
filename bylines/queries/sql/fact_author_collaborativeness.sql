SELECT *, md5(author_sid) AS pk_author_collaborativeness FROM resolved_author_collaborativeness
