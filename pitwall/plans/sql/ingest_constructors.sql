SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, 'The Ergast API' AS data_source
FROM constructors
